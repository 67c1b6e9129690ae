WITH touched AS (
    SELECT ingest_batch, count(*) AS added, ingest_batch = min(ingest_batch) OVER (PARTITION BY repo_id, day) AS is_new
    FROM master_commits
    GROUP BY ingest_batch, repo_id, day
)
SELECT ingest_batch, n_events,
       (SELECT count(*) FROM pushed_commits WHERE ingest_batch = loads.ingest_batch) AS num_commits,
       (SELECT count(*) FROM touched WHERE ingest_batch = loads.ingest_batch AND is_new) AS keys_inserted,
       (SELECT count(*) FROM touched WHERE ingest_batch = loads.ingest_batch AND NOT is_new) AS keys_updated,
       (SELECT count(*) FROM master_commits WHERE ingest_batch <= loads.ingest_batch) AS daily_total
FROM (SELECT ingest_batch, count(*) AS n_events FROM event_store GROUP BY ALL) loads
