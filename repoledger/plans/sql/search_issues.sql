SELECT repo_id, number, title, count_word(searched, 'cache') + count_word(searched, 'timeout') AS score,
       row_number() OVER (ORDER BY score DESC, repo_id, number) AS position, count(*) OVER () AS total_count
FROM (SELECT *, concat_ws(' ', title, body) AS searched FROM current_issues WHERE state = 'open')
WHERE count_word(searched, 'cache') > 0 AND count_word(searched, 'timeout') > 0
