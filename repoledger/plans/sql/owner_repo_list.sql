WITH described AS (
    SELECT repo_id, integer_at(repository, 'owner.id') AS owner_id, flag_at(repository, 'fork') AS is_fork,
           text_at(repository, 'full_name') AS full_name, text_at(repository, 'owner.type') AS owner_type,
           time_at(repository, 'created_at') AS created_at, time_at(repository, 'pushed_at') AS pushed_at
    FROM current_repositories
)
SELECT request, account_id, repo_id,
       row_number() OVER (PARTITION BY request, account_id
                          ORDER BY by_name NULLS LAST, by_time DESC NULLS LAST, repo_id) AS position,
       count(*) OVER (PARTITION BY request, account_id) AS total_count, full_name, owner_type, created_at, pushed_at
FROM (
    SELECT 'owner' AS request, owner_id AS account_id, full_name AS by_name, NULL AS by_time, * FROM described
    UNION ALL SELECT 'sources', owner_id, NULL, pushed_at, * FROM described WHERE is_fork IS NOT TRUE
    UNION ALL SELECT 'forks', owner_id, NULL, created_at, * FROM described WHERE is_fork
    UNION ALL
    SELECT 'member', user_id, full_name, NULL, described.* FROM described JOIN collaborators USING (repo_id)
    WHERE user_id IS DISTINCT FROM owner_id
)
WHERE account_id IS NOT NULL
