SELECT repo_id, CAST(dayofweek(created_at) AS INT) AS weekday, CAST(hour(created_at) AS INT) AS hour,
       count(*) AS commits
FROM unique_commits
WHERE created_at IS NOT NULL
GROUP BY ALL
