SELECT repo_id, sha,
       CASE WHEN n_failed > 0 THEN 'failure' WHEN n_pending > 0 THEN 'pending' ELSE 'success' END AS state,
       total_count, n_failed, n_pending
FROM (
    SELECT repo_id, sha, count(*) AS total_count, count(*) FILTER (state IN ('error', 'failure')) AS n_failed,
           count(*) FILTER (state = 'pending') AS n_pending
    FROM (
        SELECT repo_id, text_at(payload, 'sha') AS sha, text_at(payload, 'state') AS state
        FROM deliveries
        WHERE event_name = 'status' AND repo_id IS NOT NULL AND sha IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY repo_id, sha, text_at(payload, 'context')
            ORDER BY time_at(payload, 'created_at') DESC NULLS LAST, integer_at(payload, 'id') DESC NULLS LAST,
                     delivery_id DESC
        ) = 1
    )
    GROUP BY ALL
)
