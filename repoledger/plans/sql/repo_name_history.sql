WITH sightings AS (
    SELECT *,
           repo_name IS DISTINCT FROM lag(repo_name) OVER (PARTITION BY repo_id ORDER BY created_at, event_id) AS is_new
    FROM repo_events
    WHERE repo_name IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (is_new) OVER (PARTITION BY repo_id ORDER BY created_at, event_id) AS version FROM sightings
)
SELECT repo_id, version, repo_name, min(created_at) AS valid_from,
       lead(valid_from) OVER (PARTITION BY repo_id ORDER BY version) AS valid_to, count(*) AS n_events
FROM numbered
GROUP BY repo_id, version, repo_name
