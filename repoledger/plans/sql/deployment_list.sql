WITH notices AS (
    SELECT *, integer_at(payload, 'deployment.id') AS deployment_id,
           integer_at(payload, 'deployment_status.id') AS status_id,
           time_at(payload, 'deployment_status.created_at') AS state_at
    FROM deliveries
    WHERE event_name IN ('deployment', 'deployment_status') AND deployment_id IS NOT NULL
), records AS (
    SELECT deployment_id, repo_id, text_at(payload, 'deployment.sha') AS sha, text_at(payload, 'deployment.ref') AS ref,
           text_at(payload, 'deployment.task') AS task, text_at(payload, 'deployment.environment') AS environment,
           time_at(payload, 'deployment.created_at') AS created_at
    FROM notices
    QUALIFY row_number() OVER (PARTITION BY deployment_id ORDER BY received_at DESC, delivery_id DESC) = 1
), statuses AS (
    SELECT deployment_id, text_at(payload, 'deployment_status.state') AS state, state_at,
           count(DISTINCT status_id) OVER (PARTITION BY deployment_id) AS n_statuses
    FROM notices
    WHERE event_name = 'deployment_status' AND status_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY deployment_id ORDER BY state_at DESC NULLS LAST, status_id DESC, delivery_id DESC
    ) = 1
)
SELECT records.*, state, state_at, coalesce(n_statuses, 0) AS n_statuses
FROM records LEFT JOIN statuses USING (deployment_id)
