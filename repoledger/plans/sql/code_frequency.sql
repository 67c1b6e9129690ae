SELECT repo_id, sunday_of(merged_at) AS week,
       CAST(coalesce(sum(integer_at(pull, 'additions')), 0) AS BIGINT) AS additions,
       -CAST(coalesce(sum(integer_at(pull, 'deletions')), 0) AS BIGINT) AS deletions, count(*) AS n_pulls
FROM current_pulls
WHERE merged AND merged_at IS NOT NULL
GROUP BY ALL
