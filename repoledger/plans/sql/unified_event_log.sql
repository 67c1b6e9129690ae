SELECT 'feed' AS origin, CAST(event_id AS VARCHAR) AS record_id, type, created_at, nullif(repo_id, 0) AS repo_id,
       repo_name, actor_login, org_login, action
FROM stored_events
UNION ALL
SELECT 'hook', delivery_id, type, received_at, repo_id, text_at(payload, 'repository.full_name'),
       text_at(payload, 'sender.login'), text_at(payload, 'organization.login'), action
FROM deliveries
