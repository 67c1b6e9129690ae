SELECT delivery_id, repo_id, time_at(payload, 'repository.created_at') AS created_at,
       time_at(payload, 'repository.pushed_at') AS pushed_at, created_at = pushed_at AS same_instant
FROM deliveries
WHERE repo_id IS NOT NULL
