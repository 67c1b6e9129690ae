SELECT delivery_id, received_at, repo_id, integer_at(payload, 'pull_request.number') AS number,
       integer_at(payload, 'review.id') AS review_id, integer_at(payload, 'review.user.id') AS reviewer_id,
       text_at(payload, 'review.state') AS written_state, ascii_lower(written_state) AS state,
       state IN ('approved', 'changes_requested') AS is_verdict,
       time_at(payload, 'review.submitted_at') AS submitted_at, text_at(payload, 'review.commit_id') AS commit_id
FROM deliveries
WHERE event_name = 'pull_request_review' AND repo_id IS NOT NULL AND number IS NOT NULL AND reviewer_id IS NOT NULL
