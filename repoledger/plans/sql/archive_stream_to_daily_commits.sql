SELECT repo_id, CAST(created_at AS DATE) AS day, first(left(repo_name, 100) ORDER BY file_day, event_id) AS repo_name,
       CAST(sum(least(len(list_at(data, 'payload.commits')), 51)) AS BIGINT) AS num_commits
FROM archived_events
WHERE type = 'PushEvent' AND text_at(data, 'payload.ref') = 'refs/heads/master' AND created_at IS NOT NULL
  AND len(list_at(data, 'payload.commits')) > 0
GROUP BY ALL
