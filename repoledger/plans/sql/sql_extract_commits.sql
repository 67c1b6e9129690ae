WITH first_load AS (SELECT event_id FROM event_store ORDER BY ingest_batch, event_id DESC LIMIT 1)
SELECT event_id, pos, CASE WHEN event_id <= (SELECT event_id FROM first_load) THEN 1 ELSE 2 END AS call_no,
       repo_id, branch, actor_login AS pusher_login, created_at, left(sha, 100) AS sha
FROM pushed_commits
