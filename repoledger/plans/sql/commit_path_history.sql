WITH listed AS (
    SELECT repo_id, received_at, delivery_id, unnest(commits) AS element, generate_subscripts(commits, 1) AS pos
    FROM (SELECT *, list_at(payload, 'commits') AS commits FROM deliveries)
    WHERE event_name = 'push' AND repo_id IS NOT NULL AND text_at(payload, 'ref') = 'refs/heads/master'
), first_delivered AS (
    SELECT repo_id, element, text_at(element, 'id') AS sha FROM listed
    WHERE sha IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_id, sha ORDER BY received_at, delivery_id, pos) = 1
), touched AS (
    SELECT *, 1 AS priority, 'added' AS list, unnest(list_at(element, 'added')) AS entry FROM first_delivered
    UNION ALL SELECT *, 2, 'removed', unnest(list_at(element, 'removed')) FROM first_delivered
    UNION ALL SELECT *, 3, 'modified', unnest(list_at(element, 'modified')) FROM first_delivered
), changes AS (
    SELECT repo_id, json_extract_string(entry, '$') AS path, sha, arg_min(list, priority) AS change,
           text_at(element, 'author.name') AS author_name, time_at(element, 'timestamp') AS committed_at
    FROM touched
    WHERE path IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY repo_id, path ORDER BY committed_at DESC NULLS LAST, sha) AS position
FROM changes
