SELECT DISTINCT repo_id, integer_at(payload, 'member.id') AS user_id
FROM repo_events
WHERE type = 'MemberEvent' AND action = 'added' AND user_id IS NOT NULL
