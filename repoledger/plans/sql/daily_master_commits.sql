SELECT repo_id, day, first(repo_name ORDER BY event_id) AS repo_name, count(*) AS num_commits
FROM master_commits
GROUP BY ALL
