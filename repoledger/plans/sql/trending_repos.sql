WITH stars AS (
    SELECT repo_id, CAST(min(created_at) AS DATE) AS star_day
    FROM repo_events
    WHERE type = 'WatchEvent' AND actor_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY repo_id, actor_id
), windows AS (
    SELECT day, repo_id, count(*) AS new_stars
    FROM (SELECT repo_id, star_day + CAST(unnest(range(7)) AS INT) AS day FROM stars)
    WHERE day <= (SELECT max(star_day) FROM stars)
    GROUP BY ALL
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY new_stars DESC, repo_id) AS position, repo_id, new_stars,
       (SELECT count(*) FROM stars WHERE repo_id = windows.repo_id AND star_day <= day) AS total_stars
FROM windows
QUALIFY position <= 10
