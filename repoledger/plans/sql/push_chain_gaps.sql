SELECT event_id, repo_id, ref, created_at, lag(event_id) OVER chain AS previous_event_id,
       lag(text_at(payload, 'head')) OVER chain AS expected_sha, text_at(payload, 'before') AS before_sha
FROM (SELECT *, text_at(payload, 'ref') AS ref FROM repo_events WHERE type = 'PushEvent')
WHERE ref IS NOT NULL AND created_at IS NOT NULL
WINDOW chain AS (PARTITION BY repo_id, ref ORDER BY created_at, event_id)
QUALIFY before_sha <> expected_sha AND before_sha <> repeat('0', 40)
