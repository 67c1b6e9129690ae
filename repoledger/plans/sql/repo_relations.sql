SELECT kind, repo_id, user_id, first(login ORDER BY event_id DESC) AS login, min(created_at) AS since,
       count(*) AS n_events
FROM (
    SELECT 'star' AS kind, actor_id AS user_id, actor_login AS login, * FROM repo_events WHERE type = 'WatchEvent'
    UNION ALL
    SELECT 'fork', actor_id, actor_login, * FROM repo_events WHERE type = 'ForkEvent'
    UNION ALL
    SELECT 'collaborator', integer_at(payload, 'member.id'), text_at(payload, 'member.login'), * FROM repo_events
    WHERE type = 'MemberEvent' AND action = 'added'
)
WHERE user_id IS NOT NULL
GROUP BY ALL
