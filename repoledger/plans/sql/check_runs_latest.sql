SELECT repo_id, text_at(run, 'head_sha') AS head_sha, text_at(run, 'name') AS name, integer_at(run, 'id') AS run_id,
       text_at(run, 'status') AS status, text_at(run, 'conclusion') AS conclusion, integer_at(run, 'app.id') AS app_id,
       time_at(run, 'started_at') AS started_at, time_at(run, 'completed_at') AS completed_at,
       count(DISTINCT run_id) OVER (PARTITION BY repo_id, head_sha, name) AS n_runs
FROM (SELECT *, json_extract(payload, '$.check_run') AS run FROM deliveries WHERE event_name = 'check_run')
WHERE repo_id IS NOT NULL AND head_sha IS NOT NULL AND name IS NOT NULL AND run_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY repo_id, head_sha, name
    ORDER BY completed_at DESC NULLS LAST, run_id DESC, received_at DESC, delivery_id DESC
) = 1
