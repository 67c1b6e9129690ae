SELECT repo_id, coalesce(nullif(ascii_lower(author_email), ''), author_name, '') AS author, count(*) AS contributions,
       contributions / sum(contributions) OVER (PARTITION BY repo_id) AS share,
       row_number() OVER (PARTITION BY repo_id ORDER BY contributions DESC, author) AS position
FROM unique_commits
GROUP BY repo_id, author
