SELECT date_trunc('hour', created_at) AS hour_start, coalesce(type, 'unknown') AS type, count(*) AS n_events,
       CAST(coalesce(sum(len(list_at(payload, 'commits')[1:51])) FILTER (type = 'PushEvent'), 0) AS BIGINT) AS n_commits
FROM stored_events
WHERE created_at IS NOT NULL
GROUP BY ALL
