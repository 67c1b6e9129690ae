SELECT event_id, coalesce(integer_at(data, 'repo.id'), 0) AS repo_id, text_at(data, 'type') AS type,
       text_at(data, 'repo.name') AS repo_name, text_at(data, 'actor.login') AS actor_login,
       text_time_at(data, 'created_at') AS created_at, file_day, data
FROM archived_lines
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_day, file_hour, line) = 1
