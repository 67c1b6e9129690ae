SELECT event_id, repo_id, len(listed) AS n_listed, json_extract_string(listed[-1], '$.sha') AS sha,
       json_extract_string(listed[-1], '$.message') AS message
FROM (SELECT *, list_at(payload, 'commits') AS listed FROM stored_events WHERE type = 'PushEvent')
WHERE n_listed > 0
