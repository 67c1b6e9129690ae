WITH forks AS (
    SELECT integer_at(payload, 'forkee.id') AS fork_id, repo_id, text_at(payload, 'forkee.full_name') AS full_name,
           time_at(payload, 'forkee.created_at') AS created_at, integer_at(payload, 'forkee.watchers_count') AS watchers
    FROM repo_events
    WHERE type = 'ForkEvent' AND fork_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fork_id ORDER BY event_id) = 1
)
SELECT *, row_number() OVER (siblings ORDER BY created_at DESC NULLS LAST, fork_id) AS newest_position,
       row_number() OVER (siblings ORDER BY created_at NULLS LAST, fork_id) AS oldest_position,
       row_number() OVER (siblings ORDER BY watchers DESC NULLS LAST, fork_id) AS watchers_position,
       (SELECT count(*) FROM stored_events WHERE type = 'PushEvent' AND repo_id = fork_id) AS n_pushes
FROM forks
WINDOW siblings AS (PARTITION BY repo_id)
