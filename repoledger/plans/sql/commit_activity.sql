SELECT repo_id, sunday_of(created_at) AS week,
       count(*) FILTER (dayofweek(created_at) = 0) AS sun, count(*) FILTER (dayofweek(created_at) = 1) AS mon,
       count(*) FILTER (dayofweek(created_at) = 2) AS tue, count(*) FILTER (dayofweek(created_at) = 3) AS wed,
       count(*) FILTER (dayofweek(created_at) = 4) AS thu, count(*) FILTER (dayofweek(created_at) = 5) AS fri,
       count(*) FILTER (dayofweek(created_at) = 6) AS sat, count(*) AS total
FROM unique_commits
WHERE created_at >= TIMESTAMP '2018-12-30' AND created_at < TIMESTAMP '2019-12-29'
GROUP BY ALL
