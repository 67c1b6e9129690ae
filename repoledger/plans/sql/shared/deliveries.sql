SELECT delivery_id, timezone('UTC', received_at) AS received_at, event_name, payload,
       integer_at(payload, 'repository.id') AS repo_id, text_at(payload, 'action') AS action,
       array_to_string(list_transform(string_split(event_name, '_'), lambda part: upper(part[1]) || part[2:]), '')
           || 'Event' AS type
FROM hook_store
