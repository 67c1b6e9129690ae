SELECT event_id, repo_id, integer_at(payload, 'size') AS declared_size, len(listed) AS n_listed,
       least(coalesce(n_listed, 0), 51) AS n_extracted,
       CASE WHEN declared_size > n_extracted THEN declared_size - n_extracted WHEN declared_size IS NOT NULL THEN 0 END
           AS n_missed,
       json_extract_string(listed[-1], '$.sha') AS last_sha, last_sha = text_at(payload, 'head') AS head_matches
FROM (SELECT *, list_at(payload, 'commits') AS listed FROM stored_events WHERE type = 'PushEvent')
