SELECT file_day AS day, count(DISTINCT file_name) AS n_files, count(*) AS n_lines,
       CAST(sum(strlen(line) + 1) AS BIGINT) AS n_bytes, n_bytes / 1024 ^ 3 AS gib,
       count(*) - count(event_id) AS n_rejected, count(DISTINCT event_id) AS n_events
FROM archived_lines
GROUP BY file_day
