SELECT repo_id, user_id,
       EXISTS (SELECT 1 FROM repo_events
               WHERE type = 'WatchEvent' AND repo_id = asked.repo_id AND actor_id = asked.user_id) AS is_starred,
       EXISTS (SELECT 1 FROM collaborators WHERE repo_id = asked.repo_id AND user_id = asked.user_id) AS is_collaborator
FROM (SELECT DISTINCT repo_id, visitor_id AS user_id FROM traffic_hits WHERE visitor_id IS NOT NULL) AS asked
