SELECT repo_id, text_at(payload, 'sha') AS sha, text_at(payload, 'context') AS context,
       text_at(payload, 'state') AS state, time_at(payload, 'created_at') AS created_at,
       integer_at(payload, 'id') AS status_id, delivery_id,
       row_number() OVER (
           PARTITION BY repo_id, sha ORDER BY created_at DESC NULLS LAST, status_id DESC NULLS LAST, delivery_id DESC
       ) AS position
FROM deliveries
WHERE event_name = 'status' AND repo_id IS NOT NULL AND sha IS NOT NULL
