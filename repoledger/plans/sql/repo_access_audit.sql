SELECT repo_id, user_id, ['read', 'write', 'admin'][max(level)] AS permission, bool_or(route = 'owner') AS as_owner,
       bool_or(route = 'collaborator') AS as_collaborator, bool_or(route = 'team') AS via_team
FROM (
    SELECT repo_id, integer_at(repository, 'owner.id') AS user_id, 'owner' AS route, 3 AS level
    FROM current_repositories WHERE text_at(repository, 'owner.type') = 'User'
    UNION ALL
    SELECT repo_id, user_id, 'collaborator', 2 FROM collaborators
    UNION ALL
    SELECT repo_id, user_id, 'team', CASE permission WHEN 'admin' THEN 3 WHEN 'push' THEN 2 ELSE 1 END
    FROM team_grants JOIN (
        SELECT integer_at(payload, 'team.id') AS joined_id, integer_at(payload, 'member.id') AS user_id
        FROM deliveries WHERE event_name = 'membership'
        QUALIFY row_number() OVER (PARTITION BY joined_id, user_id ORDER BY received_at DESC, delivery_id DESC) = 1
            AND action = 'added'
    ) ON joined_id = heir_id
)
WHERE user_id IS NOT NULL AND repo_id IN (SELECT repo_id FROM current_repositories)
GROUP BY repo_id, user_id
