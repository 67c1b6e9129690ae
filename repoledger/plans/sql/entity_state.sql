WITH snapshots AS (
    SELECT *, json_extract(
        payload, CASE event_name WHEN 'deploy_key' THEN '$.key' WHEN 'page_build' THEN '$' ELSE '$.' || event_name END
    ) AS entity
    FROM deliveries
    WHERE event_name IN ('label', 'team', 'project', 'project_column', 'project_card', 'installation', 'deploy_key',
                         'page_build')
)
SELECT event_name AS kind, integer_at(entity, 'id') AS entity_id,
       CASE kind WHEN 'project_card' THEN text_at(entity, 'note') WHEN 'installation'
           THEN text_at(entity, 'account.login')
                 WHEN 'deploy_key' THEN text_at(entity, 'title') WHEN 'page_build' THEN text_at(entity, 'build.status')
                 ELSE text_at(entity, 'name') END AS caption,
       repo_id, action AS last_action, received_at AS seen_at,
       count(*) OVER (PARTITION BY kind, entity_id) AS n_snapshots
FROM snapshots
WHERE entity_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, entity_id ORDER BY received_at DESC, delivery_id DESC) = 1
    AND action IS DISTINCT FROM 'deleted'
