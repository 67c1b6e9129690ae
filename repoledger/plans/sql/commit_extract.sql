SELECT event_id, pos, repo_id, left(repo_name, 100) AS repo_name, actor_login AS pusher_login, branch, created_at,
       author_name, left(sha, 100) AS sha, message
FROM pushed_commits
