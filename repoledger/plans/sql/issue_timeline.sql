SELECT event_id, repo_id,
       CASE WHEN type IN ('IssuesEvent', 'IssueCommentEvent') THEN integer_at(payload, 'issue.number')
            WHEN type = 'PullRequestEvent' THEN integer_at(payload, 'number')
            WHEN type = 'PullRequestReviewCommentEvent' THEN integer_at(payload, 'pull_request.number') END AS number,
       row_number() OVER (PARTITION BY repo_id, number ORDER BY created_at NULLS FIRST, event_id) AS seq,
       CASE WHEN type LIKE '%CommentEvent' THEN if(action = 'created', 'commented', 'comment_' || action)
            WHEN type = 'PullRequestEvent' AND action = 'closed' AND flag_at(payload, 'pull_request.merged')
                THEN 'merged'
            ELSE action END AS event_name,
       actor_login, created_at, text_at(payload, 'label.name') AS label, text_at(payload, 'assignee.login') AS assignee
FROM repo_events
WHERE number IS NOT NULL
