SELECT event_id, repo_id,
       row_number() OVER (PARTITION BY repo_id ORDER BY created_at DESC NULLS LAST, event_id DESC) AS position,
       (position - 1) // 100 + 1 AS page, type, actor_login, created_at
FROM repo_events
