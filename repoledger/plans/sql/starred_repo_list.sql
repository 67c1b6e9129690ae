SELECT *,
       row_number() OVER (PARTITION BY user_id ORDER BY full_name NULLS LAST, repo_id) AS name_position,
       row_number() OVER (PARTITION BY user_id ORDER BY starred_at DESC NULLS LAST, repo_id) AS created_position,
       row_number() OVER (PARTITION BY user_id ORDER BY pushed_at DESC NULLS LAST, repo_id) AS pushed_position
FROM (
    SELECT user_id, repo_id, if(repository IS NULL, seen_as, text_at(repository, 'full_name')) AS full_name,
           starred_at, time_at(repository, 'pushed_at') AS pushed_at
    FROM (
        SELECT actor_id AS user_id, repo_id, min(created_at) AS starred_at, arg_max_null(repo_name, event_id) AS seen_as
        FROM repo_events WHERE type = 'WatchEvent' AND actor_id IS NOT NULL GROUP BY ALL
    ) LEFT JOIN current_repositories USING (repo_id)
    WHERE repository IS NOT NULL OR repo_id NOT IN (SELECT repo_id FROM deliveries WHERE repo_id IS NOT NULL)
)
