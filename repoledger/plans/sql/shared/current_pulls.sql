SELECT repo_id, integer_at(payload, 'number') AS number, json_extract(payload, '$.pull_request') AS pull,
       flag_at(pull, 'merged') AS merged, time_at(pull, 'merged_at') AS merged_at
FROM repo_events
WHERE type = 'PullRequestEvent' AND number IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY repo_id, number ORDER BY created_at DESC NULLS LAST, event_id DESC) = 1
