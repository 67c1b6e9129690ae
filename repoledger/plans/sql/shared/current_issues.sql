SELECT repo_id, number, event_id, issue, text_at(issue, 'state') AS state, text_at(issue, 'title') AS title,
       text_at(issue, 'body') AS body, integer_at(issue, 'comments') AS comments,
       text_at(issue, 'user.login') AS creator
FROM (
    SELECT *, integer_at(payload, 'issue.number') AS number, json_extract(payload, '$.issue') AS issue
    FROM repo_events
    WHERE type IN ('IssuesEvent', 'IssueCommentEvent') AND number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_id, number ORDER BY created_at DESC NULLS LAST, event_id DESC) = 1
)
WHERE (type <> 'IssuesEvent' OR action IS DISTINCT FROM 'deleted') AND NOT has_object(issue, 'pull_request')
