SELECT repo_id, number, reviewer_id, count(*) AS n_reviews, max(submitted_at) AS last_submitted_at,
       first(state ORDER BY submitted_at DESC NULLS LAST, review_id DESC) FILTER (is_verdict) AS verdict,
       first(commit_id ORDER BY submitted_at DESC NULLS LAST, review_id DESC) FILTER (is_verdict) AS verdict_sha
FROM (
    SELECT * FROM review_deliveries
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY received_at DESC, delivery_id DESC) = 1
)
GROUP BY ALL
