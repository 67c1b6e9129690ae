SELECT user_id, login, len(string_split(ascii_lower(login), 'mi')) - 1 AS score,
       strpos(ascii_lower(login), 'mi') - 1 AS first_offset,
       row_number() OVER (ORDER BY score DESC, first_offset, user_id) AS position, count(*) OVER () AS total_count
FROM (
    SELECT actor_id AS user_id, first(actor_login ORDER BY created_at DESC NULLS LAST, event_id DESC) AS login
    FROM stored_events
    WHERE actor_id IS NOT NULL
    GROUP BY ALL
)
WHERE score > 0
