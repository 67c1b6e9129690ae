WITH listed AS (
    SELECT repo_id, event_id, created_at, unnest(commits) AS element, generate_subscripts(commits, 1) AS pos
    FROM (SELECT *, list_at(payload, 'commits') AS commits FROM repo_events)
    WHERE type = 'PushEvent' AND text_at(payload, 'ref') = 'refs/heads/master'
), first_pushed AS (
    SELECT *, text_at(element, 'sha') AS sha FROM listed
    WHERE sha IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_id, sha ORDER BY event_id, pos) = 1
)
SELECT repo_id, sha, text_at(element, 'author.name') AS author_name, text_at(element, 'author.email') AS author_email,
       text_at(element, 'message') AS message, created_at AS pushed_at,
       row_number() OVER (PARTITION BY repo_id ORDER BY created_at DESC NULLS LAST, event_id DESC, pos DESC) AS position
FROM first_pushed
