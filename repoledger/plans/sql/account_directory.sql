WITH accounts AS (
    SELECT kind, account_id, first(login ORDER BY created_at DESC NULLS LAST, event_id DESC) AS login,
           count(DISTINCT login) AS n_logins, count(*) AS n_events,
           (row_number() OVER (PARTITION BY kind ORDER BY account_id) - 1) // 100 + 1 AS page
    FROM (
        SELECT 'user' AS kind, actor_id AS account_id, actor_login AS login, * FROM stored_events
        UNION ALL
        SELECT 'org', org_id, org_login, * FROM stored_events
    )
    WHERE account_id IS NOT NULL
    GROUP BY kind, account_id
)
SELECT *, coalesce(max(account_id) OVER (PARTITION BY kind ORDER BY page RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 0)
           AS since_id
FROM accounts
