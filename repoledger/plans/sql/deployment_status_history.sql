WITH statuses AS (
    SELECT integer_at(payload, 'deployment.id') AS deployment_id,
           integer_at(payload, 'deployment_status.id') AS status_id, repo_id,
           text_at(payload, 'deployment.environment') AS environment,
           text_at(payload, 'deployment_status.state') AS state,
           time_at(payload, 'deployment_status.created_at') AS state_at
    FROM deliveries
    WHERE event_name = 'deployment_status' AND deployment_id IS NOT NULL AND status_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY deployment_id, status_id ORDER BY received_at DESC, delivery_id DESC) = 1
)
SELECT *, row_number() OVER (PARTITION BY deployment_id ORDER BY state_at DESC NULLS LAST, status_id DESC) AS position
FROM statuses
