SELECT poll_id, pos, fetched_at, event_id, text_at(data, 'type') AS type, integer_at(data, 'repo.id') AS repo_id,
       text_at(data, 'actor.login') AS actor_login, text_time_at(data, 'created_at') AS created_at
FROM polled_objects
