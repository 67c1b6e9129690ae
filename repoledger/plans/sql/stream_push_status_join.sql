WITH pushes AS (
    SELECT *, text_at(payload, 'after') AS sha, text_at(payload, 'sender.login') AS pusher_login
    FROM deliveries
    WHERE event_name = 'push'
), results AS (
    SELECT *, text_at(payload, 'sha') AS sha, text_at(payload, 'context') AS context, text_at(payload, 'state') AS state
    FROM deliveries
    WHERE event_name = 'status' AND state IN ('success', 'failure', 'error')
)
SELECT pushes.delivery_id AS push_delivery_id, results.delivery_id AS status_delivery_id, repo_id, sha, pusher_login,
       context, state
FROM pushes JOIN results USING (repo_id, sha)
WHERE abs(epoch_us(pushes.received_at) - epoch_us(results.received_at)) <= 3600000000
