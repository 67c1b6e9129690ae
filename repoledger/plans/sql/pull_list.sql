WITH pulls AS (
    SELECT *, text_at(pull, 'state') AS state, text_at(pull, 'base.ref') AS base_ref,
           integer_at(pull, 'comments') AS comments
    FROM current_pulls
)
SELECT request, repo_id, number,
       row_number() OVER (PARTITION BY request, repo_id ORDER BY sorted_by DESC NULLS LAST, number DESC) AS position,
       text_at(pull, 'title') AS title, state, text_at(pull, 'head.label') AS head_label, base_ref, comments,
       coalesce(merged, false) AS is_merged
FROM (
    SELECT 'open' AS request, epoch_us(time_at(pull, 'created_at')) AS sorted_by, * FROM pulls WHERE state = 'open'
    UNION ALL
    SELECT 'closed_master', -epoch_us(time_at(pull, 'updated_at')), * FROM pulls
    WHERE state = 'closed' AND base_ref = 'master'
    UNION ALL
    SELECT 'popular', comments, * FROM pulls
)
