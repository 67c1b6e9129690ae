WITH roles AS (
    SELECT *, 'created' AS role, creator AS name FROM current_issues
    UNION ALL SELECT *, 'assigned', text_at(issue, 'assignee.login') FROM current_issues
    UNION ALL
    SELECT *, 'assigned', unnest(list_transform(list_at(issue, 'assignees'), lambda one: text_at(one, 'login')))
    FROM current_issues
    UNION ALL
    SELECT *, 'mentioned',
           unnest(regexp_extract_all(regexp_replace(body, '([A-Za-z0-9])@', '\1 ', 'g'), '@([A-Za-z0-9-]+)', 1))
    FROM current_issues
)
SELECT ascii_lower(name) AS login, repo_id, number, bool_or(role = 'created') AS created,
       bool_or(role = 'assigned') AS assigned, bool_or(role = 'mentioned') AS mentioned, title
FROM roles
WHERE state = 'open' AND name IS NOT NULL
GROUP BY ALL
