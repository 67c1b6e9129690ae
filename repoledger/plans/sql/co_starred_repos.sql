WITH stars AS (
    SELECT repo_id, actor_id, count(*) OVER (PARTITION BY repo_id) AS size
    FROM (SELECT DISTINCT repo_id, actor_id FROM repo_events WHERE type = 'WatchEvent' AND actor_id IS NOT NULL)
), pairs AS (
    SELECT one.repo_id, other.repo_id AS other_repo_id, count(*) AS n_common,
           n_common / (one.size + other.size - n_common) AS jaccard
    FROM stars one JOIN stars other ON one.actor_id = other.actor_id AND one.repo_id <> other.repo_id
    GROUP BY one.repo_id, other.repo_id, one.size, other.size
    HAVING n_common >= 2
)
SELECT repo_id,
       row_number() OVER (PARTITION BY repo_id ORDER BY jaccard DESC, n_common DESC, other_repo_id) AS position,
       other_repo_id, n_common, jaccard
FROM pairs
QUALIFY position <= 10
