SELECT repo_id, sha, event_id, count_word(message, 'cache') + count_word(message, 'timeout') AS score,
       length(regexp_extract(ascii_lower(message), '(?s)^(|.*?[^\pL\pN])(cache|timeout)([^\pL\pN]|$)', 1))
           AS first_offset,
       row_number() OVER (ORDER BY score DESC, repo_id, sha) AS position, count(*) OVER () AS total_count
FROM unique_commits
WHERE count_word(message, 'cache') > 0 AND count_word(message, 'timeout') > 0
