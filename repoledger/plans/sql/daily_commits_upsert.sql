WITH both_sides AS (
    SELECT repo_id, day, first(repo_name ORDER BY shard) AS repo_name, sum(num_commits) AS n, true AS was_stored
    FROM shard_counts GROUP BY ALL
    UNION ALL
    SELECT repo_id, day, first(repo_name ORDER BY event_id), count(*), false FROM master_commits GROUP BY ALL
)
SELECT repo_id, day, first(repo_name ORDER BY was_stored DESC) AS repo_name, CAST(sum(n) AS BIGINT) AS num_commits,
       CASE WHEN count(*) = 2 THEN 'updated' WHEN bool_or(was_stored) THEN 'unchanged' ELSE 'inserted' END AS outcome
FROM both_sides
GROUP BY ALL
