SELECT event_id, ingest_batch, repo_id, CAST(created_at AS DATE) AS day, left(repo_name, 100) AS repo_name
FROM pushed_commits
WHERE branch = 'refs/heads/master' AND created_at IS NOT NULL
