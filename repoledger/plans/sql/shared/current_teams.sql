SELECT integer_at(payload, 'team.id') AS team_id, integer_at(payload, 'team.parent.id') AS parent_id,
       text_at(payload, 'team.permission') AS permission
FROM deliveries
WHERE event_name = 'team' AND team_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY received_at DESC, delivery_id DESC) = 1
    AND action IS DISTINCT FROM 'deleted'
