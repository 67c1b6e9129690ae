SELECT repo_id, parent_id, root_repo_id, depth,
       CASE WHEN root_repo_id IS NOT NULL THEN count(*) OVER (PARTITION BY root_repo_id) END AS network_size
FROM fork_trees FULL JOIN (SELECT fork_id AS repo_id, parent_id FROM fork_links) USING (repo_id)
