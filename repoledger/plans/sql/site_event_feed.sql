SELECT event_id, repo_id, type, created_at
FROM stored_events
WHERE is_public
ORDER BY created_at DESC NULLS LAST, event_id DESC
LIMIT 100
