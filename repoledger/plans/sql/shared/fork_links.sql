SELECT integer_at(payload, 'forkee.id') AS fork_id, arg_min(repo_id, event_id) AS parent_id
FROM repo_events
WHERE type = 'ForkEvent' AND fork_id NOT IN (0, repo_id)
GROUP BY ALL
