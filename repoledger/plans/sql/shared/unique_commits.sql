SELECT * FROM pushed_commits
WHERE repo_id <> 0 AND sha IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY repo_id, sha ORDER BY event_id, pos) = 1
