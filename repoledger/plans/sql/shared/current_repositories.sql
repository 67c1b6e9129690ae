SELECT repo_id, received_at, json_extract(payload, '$.repository') AS repository,
       count(*) OVER (PARTITION BY repo_id) AS n_snapshots
FROM deliveries
WHERE repo_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY received_at DESC, delivery_id DESC) = 1
    AND (event_name <> 'repository' OR action IS DISTINCT FROM 'deleted')
