SELECT repo_id, text_at(repository, 'full_name') AS full_name, text_at(repository, 'language') AS language,
       integer_at(repository, 'stargazers_count') AS stars, count_word(searched, 'cache') AS score,
       row_number() OVER (ORDER BY stars DESC, repo_id) AS position, count(*) OVER () AS total_count
FROM (
    SELECT *, concat_ws(' ', text_at(repository, 'name'), text_at(repository, 'description')) AS searched
    FROM current_repositories
)
WHERE flag_at(repository, 'fork') IS NOT TRUE AND stars >= 1 AND score > 0
