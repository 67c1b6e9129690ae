SELECT repo_id, day, first(repo_name ORDER BY ingest_batch, event_id) AS repo_name, count(*) AS num_commits,
       count(*) AS stored_rows
FROM master_commits
GROUP BY ALL
