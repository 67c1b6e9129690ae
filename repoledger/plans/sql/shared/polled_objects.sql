SELECT *, CASE WHEN regexp_full_match(text_at(data, 'id'), '[0-9]+') THEN TRY_CAST(text_at(data, 'id') AS BIGINT) END
           AS event_id
FROM (
    SELECT poll_id, CAST(generate_subscripts(listed, 1) - 1 AS INT) AS pos, timezone('UTC', fetched_at) AS fetched_at,
           unnest(listed) AS data
    FROM (
        SELECT *,
               CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\[')
                    THEN json_extract(body, '$[*]') END AS listed
        FROM poll_pages
        WHERE http_status = 200
    )
)
WHERE json_type(data) = 'OBJECT'
