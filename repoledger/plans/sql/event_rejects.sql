SELECT file_name, line,
       CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
            WHEN data IS NULL THEN 'not_object'
            WHEN written_id IS NULL THEN 'missing_id'
            WHEN event_id IS NULL THEN 'bad_id'
            WHEN text_at(data, 'repo.id') IS NOT NULL AND integer_at(data, 'repo.id') IS NULL THEN 'bad_repo_id'
            WHEN text_at(data, 'created_at') IS NOT NULL AND text_time_at(data, 'created_at') IS NULL THEN 'bad_time'
       END AS reason,
       event_id IS NOT NULL AS kept
FROM archived_lines
WHERE reason IS NOT NULL
