WITH deployed AS (
    SELECT repo_id, text_at(payload, 'deployment.sha') AS sha,
           text_at(payload, 'deployment.environment') AS environment,
           min(time_at(payload, 'deployment_status.created_at')) AS deployed_at
    FROM deliveries
    WHERE event_name = 'deployment_status' AND text_at(payload, 'deployment_status.state') = 'success'
    GROUP BY ALL
), pushed AS (
    SELECT repo_id, text_at(payload, 'after') AS sha, min(received_at) AS pushed_at
    FROM deliveries
    WHERE event_name = 'push'
    GROUP BY ALL
)
SELECT repo_id, sha, environment, pushed_at, deployed_at,
       (epoch_us(deployed_at) - epoch_us(pushed_at)) / 1000000 AS lead_seconds
FROM (SELECT * FROM deployed WHERE COLUMNS(*) IS NOT NULL) LEFT JOIN pushed USING (repo_id, sha)
