WITH releases AS (
    SELECT integer_at(payload, 'release.id') AS release_id, repo_id, text_at(payload, 'release.tag_name') AS tag_name,
           flag_at(payload, 'release.draft') AS draft, flag_at(payload, 'release.prerelease') AS prerelease,
           time_at(payload, 'release.published_at') AS published_at, list_at(payload, 'release.assets') AS assets,
           published_at IS NOT NULL AND draft IS NOT TRUE AND prerelease IS NOT TRUE AS is_full
    FROM repo_events
    WHERE type = 'ReleaseEvent' AND release_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY release_id ORDER BY created_at DESC NULLS LAST, event_id DESC) = 1
        AND action IS DISTINCT FROM 'deleted'
), marked AS (
    SELECT *,
           is_full AND row_number() OVER (PARTITION BY repo_id, is_full ORDER BY published_at DESC, release_id DESC) = 1
               AS is_latest
    FROM releases
), listed AS (
    SELECT *, CAST(unnest(if(len(assets) > 0, generate_series(1, len(assets)), [0])) AS INT) AS asset_pos FROM marked
)
SELECT release_id, asset_pos, repo_id, tag_name, draft, prerelease, published_at, is_latest,
       text_at(asset, 'name') AS asset_name, integer_at(asset, 'size') AS asset_size,
       integer_at(asset, 'download_count') AS download_count
FROM (SELECT *, assets[asset_pos] AS asset FROM listed)
