WITH gaps AS (
    SELECT *, epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY actor_id ORDER BY created_at)) AS gap
    FROM stored_events
    WHERE actor_id IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY actor_id ORDER BY created_at) AS session FROM gaps
)
SELECT actor_id AS user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS n_events,
       count(*) FILTER (type = 'PushEvent') AS n_pushes
FROM numbered
GROUP BY actor_id, session
