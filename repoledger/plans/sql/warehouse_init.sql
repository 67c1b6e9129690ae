SELECT unnest(['created', 'reset']) AS stage, 0 AS n_events, 0 AS n_commits, 0 AS n_daily, 0 AS last_aggregated_id
UNION ALL
SELECT unnest(['loaded', 'reopened']), (SELECT count(*) FROM event_store), (SELECT count(*) FROM pushed_commits),
       (SELECT count(DISTINCT (repo_id, day)) FROM master_commits), (SELECT greatest(max(event_id), 0) FROM event_store)
