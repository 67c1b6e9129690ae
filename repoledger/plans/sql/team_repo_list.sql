SELECT team_id,
       if(repo_id IS NULL, 0, row_number() OVER (PARTITION BY team_id ORDER BY full_name NULLS LAST, repo_id)) AS position,
       repo_id, full_name, distance
FROM current_teams LEFT JOIN (
    SELECT heir_id AS team_id, repo_id, text_at(repository, 'full_name') AS full_name, min(distance) AS distance
    FROM team_grants JOIN current_repositories USING (repo_id)
    GROUP BY ALL
) USING (team_id)
