SELECT event_id, CASE count(fetched_at) WHEN 0 THEN 'archive' WHEN count(*) THEN 'poll' ELSE 'both' END AS found_in,
       count(*) - count(fetched_at) AS n_archived, count(fetched_at) AS n_polled, min(fetched_at) AS first_polled_at,
       count(DISTINCT text_at(data, 'repo.name')) > 1 AS names_differ
FROM (
    SELECT event_id, fetched_at, CAST(data AS VARCHAR) AS data FROM polled_objects
    UNION ALL
    SELECT event_id, NULL, data FROM archived_lines
)
WHERE event_id IS NOT NULL
GROUP BY ALL
