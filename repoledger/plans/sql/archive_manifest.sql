WITH hours AS (
    SELECT range AS hour_start, strftime(range, '%Y-%m-%d-%-H') || '.json.gz' AS file_name
    FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2020-01-01', INTERVAL 1 HOUR)
)
SELECT hour_start, file_name, 'https://archive.forge.example/' || file_name AS url, count(line) AS n_lines,
       count(line) = 0 AS is_missing
FROM hours LEFT JOIN archive_lines USING (file_name)
GROUP BY ALL
