WITH last_year AS (
    SELECT repo_id, sha, (CAST(created_at AS DATE) - DATE '2018-12-30') // 7 AS week_index,
           contains(repo_name, '/') AND ascii_lower(actor_login) = split_part(ascii_lower(repo_name), '/', 1)
               AS by_owner
    FROM unique_commits
    WHERE created_at >= TIMESTAMP '2018-12-30' AND created_at < TIMESTAMP '2019-12-29'
), weeks AS (
    SELECT repo_id, CAST(unnest(range(52)) AS INT) AS week_index FROM (SELECT DISTINCT repo_id FROM last_year)
)
SELECT weeks.*, count(sha) AS all_commits, count(*) FILTER (by_owner) AS owner_commits
FROM weeks LEFT JOIN last_year USING (repo_id, week_index)
GROUP BY ALL
