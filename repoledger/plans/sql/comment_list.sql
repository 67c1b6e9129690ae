WITH last_seen AS (
    SELECT CASE type WHEN 'IssueCommentEvent' THEN 'issue' WHEN 'PullRequestReviewCommentEvent' THEN 'pull_request'
                     WHEN 'CommitCommentEvent' THEN 'commit' END AS kind,
           integer_at(payload, 'comment.id') AS comment_id, repo_id, payload
    FROM repo_events
    WHERE kind IS NOT NULL AND comment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kind, comment_id ORDER BY created_at DESC NULLS LAST, event_id DESC) = 1
        AND action IS DISTINCT FROM 'deleted'
)
SELECT kind, comment_id, repo_id,
       CASE kind WHEN 'issue' THEN CAST(integer_at(payload, 'issue.number') AS VARCHAR)
                 WHEN 'pull_request' THEN CAST(integer_at(payload, 'pull_request.number') AS VARCHAR)
                 ELSE text_at(payload, 'comment.commit_id') END AS subject,
       text_at(payload, 'comment.user.login') AS user_login, text_at(payload, 'comment.body') AS body,
       time_at(payload, 'comment.created_at') AS created_at, time_at(payload, 'comment.updated_at') AS updated_at,
       coalesce(integer_at(payload, 'comment.reactions.total_count'), 0) AS reactions,
       coalesce(integer_at(payload, 'comment.reactions."+1"'), 0) AS plus_one,
       row_number() OVER (PARTITION BY repo_id, kind ORDER BY created_at NULLS FIRST, comment_id) AS position
FROM last_seen
