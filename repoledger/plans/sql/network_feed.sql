SELECT root AS root_repo_id, row_number() OVER (feed ORDER BY created_at DESC NULLS LAST, event_id DESC) AS position,
       event_id, repo_id, type, created_at, count(*) OVER feed AS total_count
FROM (SELECT *, coalesce(root_repo_id, repo_id) AS root FROM repo_events LEFT JOIN fork_trees USING (repo_id))
WHERE is_public
WINDOW feed AS (PARTITION BY root)
QUALIFY position <= 100
