WITH activity AS (
    SELECT repo_id, CAST(date_trunc('month', created_at) AS DATE) AS month, event_id, type, action, actor_id, payload
    FROM repo_events
    WHERE created_at IS NOT NULL
    UNION ALL BY NAME
    SELECT repo_id, CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month
    FROM traffic_hits
    WHERE kind = 'view' AND ts IS NOT NULL AND repo_id <> 0
), months AS (
    SELECT repo_id, month, count(event_id) AS n_events, count(DISTINCT actor_id) AS n_actors,
           CAST(coalesce(sum(len(list_at(payload, 'commits')[1:51]))
               FILTER (type = 'PushEvent' AND text_at(payload, 'ref') = 'refs/heads/master'),
               0) AS BIGINT) AS master_commits,
           count(DISTINCT actor_id) FILTER (type = 'WatchEvent') AS n_stars,
           count(*) FILTER (type = 'IssuesEvent' AND action = 'opened') AS issues_opened,
           count(*) FILTER (type = 'PullRequestEvent' AND action = 'closed' AND flag_at(payload, 'pull_request.merged'))
               AS pulls_merged,
           count(*) - count(event_id) AS n_views
    FROM activity
    GROUP BY ALL
)
SELECT this.*, this.master_commits - coalesce(earlier.master_commits, 0) AS commits_change
FROM months this
LEFT JOIN months earlier ON earlier.repo_id = this.repo_id AND earlier.month = this.month - INTERVAL 1 MONTH
