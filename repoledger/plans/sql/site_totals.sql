WITH entities AS (
    SELECT type, text_at(payload, 'issue.state') AS state, flag_at(payload, 'pull_request.merged') AS merged,
           CASE type WHEN 'IssuesEvent' THEN repo_id || '#' || integer_at(payload, 'issue.number')
                     WHEN 'PullRequestEvent' THEN repo_id || '#' || integer_at(payload, 'number')
                     ELSE '#' || integer_at(payload, 'comment.id') END AS entity
    FROM repo_events
    WHERE entity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY type, entity ORDER BY created_at DESC NULLS LAST, event_id DESC) = 1
        AND action IS DISTINCT FROM 'deleted'
), milestones AS (
    SELECT integer_at(payload, 'milestone.id') AS id, text_at(payload, 'milestone.state') AS state
    FROM deliveries
    WHERE event_name = 'milestone' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, delivery_id DESC) = 1
        AND action IS DISTINCT FROM 'deleted'
)
SELECT 'total_repos' AS metric, count(DISTINCT repo_id) AS value FROM repo_events
UNION ALL SELECT 'org_repos', count(DISTINCT repo_id) FROM repo_events WHERE org_id IS NOT NULL
UNION ALL SELECT 'fork_repos',
count(DISTINCT integer_at(payload, 'forkee.id')) FROM repo_events WHERE type = 'ForkEvent'
UNION ALL SELECT 'total_pushes', count(*) FROM repo_events WHERE type = 'PushEvent'
UNION ALL SELECT 'total_users', count(DISTINCT actor_id) FROM repo_events
UNION ALL SELECT 'total_orgs', count(DISTINCT org_id) FROM repo_events
UNION ALL SELECT 'total_issues', count(*) FROM entities WHERE type = 'IssuesEvent'
UNION ALL SELECT 'open_issues', count(*) FROM entities WHERE type = 'IssuesEvent' AND state = 'open'
UNION ALL SELECT 'closed_issues', count(*) FROM entities WHERE type = 'IssuesEvent' AND state = 'closed'
UNION ALL SELECT 'total_pulls', count(*) FROM entities WHERE type = 'PullRequestEvent'
UNION ALL SELECT 'merged_pulls', count(*) FROM entities WHERE type = 'PullRequestEvent' AND merged
UNION ALL SELECT 'total_issue_comments', count(*) FROM entities WHERE type = 'IssueCommentEvent'
UNION ALL SELECT 'total_pull_request_comments', count(*) FROM entities WHERE type = 'PullRequestReviewCommentEvent'
UNION ALL SELECT 'total_commit_comments', count(*) FROM entities WHERE type = 'CommitCommentEvent'
UNION ALL SELECT 'total_milestones', count(*) FROM milestones
UNION ALL SELECT 'open_milestones', count(*) FROM milestones WHERE state = 'open'
