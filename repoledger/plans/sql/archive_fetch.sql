WITH wanted AS (
    SELECT site || '/' || strftime(hour, '%Y-%m-%d-%-H') || '.json.gz' AS path, hour
    FROM (
        SELECT site, unnest(range(TIMESTAMP '2019-12-29', TIMESTAMP '2020-01-01', INTERVAL 1 HOUR)) AS hour
        FROM (SELECT DISTINCT split_part(path, '/', 1) AS site FROM archive_files WHERE contains(path, '/'))
    )
)
SELECT wanted.path,
       CASE WHEN answer.path IS NULL THEN 'absent'
            WHEN http_status IS DISTINCT FROM 200 OR content IS NULL THEN 'failed'
            WHEN hour < TIMESTAMP '2019-12-30' THEN 'cached'
            ELSE 'fetched' END AS outcome,
       CASE WHEN http_status = 200 THEN octet_length(content) END AS n_bytes
FROM wanted LEFT JOIN archive_files answer ON answer.path = wanted.path
