WITH suites AS (
    SELECT integer_at(suite, 'id') AS suite_id, repo_id, text_at(suite, 'head_sha') AS head_sha,
           integer_at(suite, 'app.id') AS app_id, text_at(suite, 'status') AS status,
           text_at(suite, 'conclusion') AS conclusion
    FROM (SELECT *, json_extract(payload, '$.check_suite') AS suite FROM deliveries WHERE event_name = 'check_suite')
    WHERE suite_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY suite_id ORDER BY status IS DISTINCT FROM 'completed', received_at DESC, delivery_id DESC
    ) = 1
), runs AS (
    SELECT integer_at(payload, 'check_run.check_suite.id') AS suite_id, integer_at(payload, 'check_run.id') AS run_id,
           text_at(payload, 'check_run.status') = 'completed' AS completed
    FROM deliveries
    WHERE event_name = 'check_run'
)
SELECT suites.*, count(DISTINCT run_id) AS n_runs, count(DISTINCT run_id) FILTER (completed) AS n_completed
FROM suites LEFT JOIN runs USING (suite_id)
GROUP BY ALL
