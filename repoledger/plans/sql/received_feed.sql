WITH follows AS (
    SELECT user_id, repo_id, timezone('UTC', min(created_at) FILTER (subscribed)) AS since
    FROM repo_subscriptions
    GROUP BY user_id, repo_id
    HAVING count(*) FILTER (ignored) = 0
)
SELECT user_id, row_number() OVER (feed ORDER BY created_at DESC, event_id DESC) AS position,
       event_id, repo_id, type, created_at, count(*) OVER feed AS total_count
FROM follows JOIN stored_events USING (repo_id)
WHERE is_public AND created_at > since AND actor_id IS DISTINCT FROM user_id
WINDOW feed AS (PARTITION BY user_id)
QUALIFY position <= 100
