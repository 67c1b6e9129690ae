SELECT repo_id, day, first(repo_name ORDER BY shard) AS repo_name, CAST(sum(num_commits) AS BIGINT) AS num_commits,
       count(DISTINCT shard) AS n_shards, count(DISTINCT repo_name) > 1 AS names_differ
FROM shard_counts
GROUP BY ALL
