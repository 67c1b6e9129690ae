WITH counts AS (
    SELECT repo_id, dimension, value,
           first(title ORDER BY seen_at DESC, title DESC) FILTER (title IS NOT NULL AND dimension = 'path') AS title,
           count(*) AS n_hits, count(DISTINCT visitor_id) AS uniques
    FROM (SELECT *, unnest(['referrer', 'path']) AS dimension, unnest([referrer, path]) AS value FROM recent_hits)
    WHERE kind = 'view' AND value <> ''
    GROUP BY ALL
)
SELECT repo_id, dimension,
       row_number() OVER (PARTITION BY repo_id, dimension ORDER BY n_hits DESC, uniques DESC, value) AS position,
       value, title, n_hits, uniques
FROM counts
QUALIFY position <= 10
