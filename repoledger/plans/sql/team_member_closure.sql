WITH RECURSIVE teams AS (
    SELECT integer_at(payload, 'team.id') AS team_id, integer_at(payload, 'team.parent.id') AS parent_id
    FROM deliveries
    WHERE event_name = 'team' AND team_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY received_at DESC, delivery_id DESC) = 1
        AND action IS DISTINCT FROM 'deleted'
), members AS (
    SELECT integer_at(payload, 'team.id') AS joined_id, integer_at(payload, 'member.id') AS user_id
    FROM deliveries
    WHERE event_name = 'membership' AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY joined_id, user_id ORDER BY received_at DESC, delivery_id DESC) = 1
        AND action = 'added'
), climbs (joined_id, team_id, visited) AS (
    SELECT team_id, team_id, [team_id] FROM teams
    UNION ALL
    SELECT joined_id, parent_id, list_append(visited, parent_id)
    FROM climbs JOIN teams USING (team_id)
    WHERE parent_id IN (SELECT team_id FROM teams) AND NOT list_contains(visited, parent_id)
)
SELECT team_id, user_id, min(len(visited) - 1) AS distance
FROM climbs JOIN members USING (joined_id)
GROUP BY ALL
