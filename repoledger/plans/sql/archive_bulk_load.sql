SELECT event_id, repo_id, type, repo_name, actor_login, created_at, CAST(NULL AS DATE) AS load_day
FROM stored_events
UNION ALL
SELECT event_id, repo_id, type, repo_name, actor_login, created_at, file_day
FROM archived_events
WHERE event_id NOT IN (SELECT event_id FROM event_store)
