SELECT event_id, poll_id, coalesce(integer_at(data, 'repo.id'), 0) AS repo_id, text_at(data, 'type') AS type,
       text_at(data, 'repo.name') AS repo_name, text_time_at(data, 'created_at') AS created_at
FROM polled_objects
WHERE event_id IS NOT NULL AND event_id NOT IN (SELECT event_id FROM event_store)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY poll_id, pos) = 1
