WITH pieces AS (
    SELECT repo_id, sha, created_at, unnest(parts[:-2]) AS before, unnest(parts[2:]) AS after
    FROM (SELECT *, string_split(message, '#') AS parts FROM pushed_commits WHERE repo_id <> 0 AND sha IS NOT NULL)
), mentions AS (
    SELECT repo_id, sha, CAST(regexp_extract(after, '^[0-9]+') AS BIGINT) AS number,
           bool_or(regexp_matches(ascii_lower(before), '(^|[^a-z0-9])(fixes|closes) $')) AS closes,
           min(created_at) AS first_pushed_at
    FROM pieces
    WHERE length(regexp_extract(after, '^[0-9]+')) BETWEEN 1 AND 18
    GROUP BY ALL
)
SELECT *, CASE
    WHEN EXISTS (SELECT 1 FROM repo_events WHERE type = 'PullRequestEvent' AND repo_id = mentions.repo_id
                                             AND integer_at(payload, 'number') = number) THEN 'pull'
    WHEN EXISTS (SELECT 1 FROM repo_events WHERE type = 'IssuesEvent' AND repo_id = mentions.repo_id
                                             AND integer_at(payload, 'issue.number') = number) THEN 'issue'
    ELSE 'unknown' END AS target
FROM mentions
