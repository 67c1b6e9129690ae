SELECT file_name, line, CAST(file_name[1:10] AS DATE) AS file_day,
       CAST(split_part(file_name[12:], '.', 1) AS INT) AS file_hour,
       CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*[{]') THEN line END AS data,
       text_at(data, 'id') AS written_id,
       CASE WHEN regexp_full_match(written_id, '[0-9]+') THEN TRY_CAST(written_id AS BIGINT) END AS event_id
FROM archive_lines
