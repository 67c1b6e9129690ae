WITH stored AS (
    SELECT event_id, pos, repo_id, left(repo_name, 100) AS repo_name, left(sha, 100) AS sha, created_at
    FROM pushed_commits
), probe AS (
    SELECT * FROM stored WHERE COLUMNS(*) IS NOT NULL ORDER BY event_id DESC, pos LIMIT 1
)
SELECT 'event_id' AS lookup, * FROM stored WHERE event_id = (SELECT event_id FROM probe)
UNION ALL SELECT 'repo_id', * FROM stored WHERE repo_id = (SELECT repo_id FROM probe)
UNION ALL SELECT 'repo_name', * FROM stored WHERE repo_name = (SELECT repo_name FROM probe)
UNION ALL SELECT 'sha', * FROM stored WHERE sha = (SELECT sha FROM probe)
UNION ALL SELECT 'created_at', * FROM stored
WHERE created_at BETWEEN (SELECT created_at - INTERVAL 7 DAY FROM probe) AND (SELECT created_at FROM probe)
