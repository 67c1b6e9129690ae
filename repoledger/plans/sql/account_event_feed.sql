SELECT scope, account_id, row_number() OVER (feed ORDER BY created_at DESC NULLS LAST, event_id DESC) AS position,
       event_id, repo_id, type, created_at, count(*) OVER feed AS total_count
FROM (
    SELECT 'org' AS scope, org_id AS account_id, * FROM stored_events
    UNION ALL
    SELECT 'actor', actor_id, * FROM stored_events
)
WHERE is_public AND account_id IS NOT NULL
WINDOW feed AS (PARTITION BY scope, account_id)
QUALIFY position <= 100
