WITH RECURSIVE climbs (heir_id, team_id, visited) AS (
    SELECT team_id, team_id, [team_id] FROM current_teams
    UNION ALL
    SELECT heir_id, parent_id, list_append(visited, parent_id)
    FROM climbs JOIN current_teams USING (team_id)
    WHERE parent_id IN (SELECT team_id FROM current_teams) AND NOT list_contains(visited, parent_id)
)
SELECT heir_id, repo_id, permission, len(visited) - 1 AS distance
FROM climbs JOIN current_teams USING (team_id)
JOIN (SELECT DISTINCT integer_at(payload, 'team.id') AS team_id, repo_id FROM deliveries WHERE event_name = 'team_add')
    USING (team_id)
