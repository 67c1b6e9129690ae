WITH pulls AS (
    SELECT repo_id, integer_at(payload, 'number') AS number, text_at(payload, 'pull_request.head.sha') AS sha,
           flag_at(payload, 'pull_request.draft') AS draft
    FROM deliveries
    WHERE event_name = 'pull_request' AND repo_id IS NOT NULL AND number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY repo_id, number ORDER BY received_at DESC, delivery_id DESC) = 1
        AND text_at(payload, 'pull_request.state') = 'open'
), verdicts AS (
    SELECT repo_id, number, state AS verdict FROM review_deliveries
    WHERE is_verdict
    QUALIFY row_number() OVER (
        PARTITION BY repo_id, number, reviewer_id
        ORDER BY submitted_at DESC NULLS LAST, review_id DESC NULLS LAST, delivery_id DESC
    ) = 1
)
SELECT repo_id, number, sha AS head_sha, coalesce(state, 'none') AS status,
       count(*) FILTER (verdict = 'approved') AS n_approved, count(*) FILTER (verdict <> 'approved') AS n_blocking,
       draft IS NOT TRUE AND status = 'success' AND n_approved >= 1 AND n_blocking = 0 AS ready
FROM pulls LEFT JOIN commit_states USING (repo_id, sha) LEFT JOIN verdicts USING (repo_id, number)
GROUP BY repo_id, number, sha, state, draft
