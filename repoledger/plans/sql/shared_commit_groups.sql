WITH RECURSIVE holdings AS (
    SELECT repo_id, sha, count(*) OVER (PARTITION BY sha) AS n_holders, min(repo_id) OVER (PARTITION BY sha) AS hub
    FROM unique_commits
    WHERE sha <> ''
), links AS (
    SELECT repo_id AS one, hub AS other FROM holdings UNION SELECT hub, repo_id FROM holdings
), reached (origin, repo_id) AS (
    SELECT one, one FROM links GROUP BY one HAVING min(other) >= one
    UNION
    SELECT origin, other FROM reached JOIN links ON one = repo_id AND other > origin
)
SELECT repo_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, n_shared
FROM (SELECT repo_id, min(origin) AS group_id FROM reached GROUP BY ALL)
JOIN (SELECT repo_id, count(*) FILTER (n_holders > 1) AS n_shared FROM holdings GROUP BY ALL) USING (repo_id)
