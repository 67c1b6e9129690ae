SELECT * EXCLUDE (element, payload), text_at(payload, 'ref') AS branch, text_at(element, 'sha') AS sha,
       text_at(element, 'message') AS message, text_at(element, 'author.name') AS author_name,
       text_at(element, 'author.email') AS author_email
FROM (
    SELECT * EXCLUDE (listed), unnest(listed) AS element, CAST(generate_subscripts(listed, 1) - 1 AS INT) AS pos
    FROM (SELECT *, list_at(payload, 'commits')[1:51] AS listed FROM stored_events WHERE type = 'PushEvent')
)
