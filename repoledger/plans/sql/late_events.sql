WITH cursors AS (
    SELECT ingest_batch,
           (SELECT greatest(max(event_id), 0) FROM event_store WHERE ingest_batch < loads.ingest_batch) AS cursor_id
    FROM (SELECT DISTINCT ingest_batch FROM event_store) loads
)
SELECT event_id, repo_id, ingest_batch, cursor_id, type,
       CASE WHEN type = 'PushEvent' THEN least(coalesce(len(list_at(payload, 'commits')), 0), 51) ELSE 0 END
           AS lost_commits
FROM stored_events JOIN cursors USING (ingest_batch)
WHERE event_id <= cursor_id
