WITH named AS (SELECT *, text_at(payload, 'ref') AS written FROM repo_events), changes AS (
    SELECT text_at(payload, 'ref_type') AS ref_type, written AS ref, * FROM named
    WHERE type IN ('CreateEvent', 'DeleteEvent') AND ref_type IN ('branch', 'tag') AND written IS NOT NULL
    UNION ALL SELECT 'branch', written[12:], * FROM named WHERE type = 'PushEvent' AND written LIKE 'refs/heads/%'
    UNION ALL SELECT 'tag', written[11:], * FROM named WHERE type = 'PushEvent' AND written LIKE 'refs/tags/%'
)
SELECT repo_id, ref_type, ref, CASE WHEN type = 'PushEvent' THEN text_at(payload, 'head') END AS head_sha,
       created_at AS updated_at
FROM changes
QUALIFY row_number() OVER (PARTITION BY repo_id, ref_type, ref ORDER BY created_at DESC NULLS LAST, event_id DESC) = 1
    AND type <> 'DeleteEvent'
