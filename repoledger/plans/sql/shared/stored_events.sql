SELECT event_id, repo_id, ingest_batch, text_at(data, 'type') AS type, flag_at(data, 'public') AS is_public,
       text_time_at(data, 'created_at') AS created_at, text_at(data, 'repo.name') AS repo_name,
       integer_at(data, 'actor.id') AS actor_id, text_at(data, 'actor.login') AS actor_login,
       integer_at(data, 'org.id') AS org_id, text_at(data, 'org.login') AS org_login,
       text_at(data, 'payload.action') AS action, json_extract(data, '$.payload') AS payload
FROM event_store
