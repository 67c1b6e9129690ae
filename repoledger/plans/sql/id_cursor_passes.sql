WITH passes AS (
    SELECT ingest_batch,
           greatest(max(max(event_id)) OVER (loads ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1
               AS start_id,
           max(max(event_id)) OVER loads AS end_id
    FROM event_store
    GROUP BY ingest_batch
    WINDOW loads AS (ORDER BY ingest_batch)
)
SELECT ingest_batch, start_id, end_id, start_id <= end_id AS has_work,
       (SELECT count(*) FROM pushed_commits
        WHERE ingest_batch <= passes.ingest_batch AND event_id BETWEEN start_id AND end_id) AS num_commits,
       greatest(end_id, start_id - 1) AS cursor_after
FROM passes
