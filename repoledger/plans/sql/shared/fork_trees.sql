WITH RECURSIVE descent (repo_id, root_repo_id, depth) AS (
    SELECT DISTINCT parent_id, parent_id, CAST(0 AS BIGINT) FROM fork_links
    WHERE parent_id NOT IN (SELECT fork_id FROM fork_links)
    UNION ALL
    SELECT fork_id, root_repo_id, depth + 1 FROM descent JOIN fork_links ON parent_id = repo_id
)
SELECT * FROM descent
