SELECT repo_id, user_id, sunday_of(done_at) AS week, count(sha) AS commits,
       CAST(coalesce(sum(added), 0) AS BIGINT) AS additions, CAST(coalesce(sum(deleted), 0) AS BIGINT) AS deletions,
       CAST(sum(commits) OVER (PARTITION BY repo_id, user_id) AS BIGINT) AS total
FROM (
    SELECT repo_id, actor_id AS user_id, created_at AS done_at, sha, 0 AS added, 0 AS deleted FROM unique_commits
    UNION ALL
    SELECT repo_id, integer_at(pull, 'user.id'), merged_at, NULL, integer_at(pull, 'additions'),
           integer_at(pull, 'deletions')
    FROM current_pulls
    WHERE merged
)
WHERE user_id IS NOT NULL AND done_at IS NOT NULL
GROUP BY repo_id, user_id, week
