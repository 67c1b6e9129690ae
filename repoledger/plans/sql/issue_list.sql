SELECT request, repo_id, number,
       row_number() OVER (PARTITION BY request, repo_id ORDER BY sorted_by DESC NULLS LAST, number DESC) AS position,
       title, state, comments, creator
FROM (
    SELECT 'open' AS request, epoch_us(time_at(issue, 'created_at')) AS sorted_by, * FROM current_issues
    WHERE state = 'open'
    UNION ALL
    SELECT 'bugs', comments, * FROM current_issues
    WHERE has_object(issue, 'assignee')
      AND list_contains(list_transform(list_at(issue, 'labels'), lambda label: text_at(label, 'name')), 'bug')
    UNION ALL
    SELECT 'unplanned', epoch_us(time_at(issue, 'updated_at')), * FROM current_issues
    WHERE state = 'open' AND NOT has_object(issue, 'milestone') AND NOT has_object(issue, 'assignee')
      AND time_at(issue, 'updated_at') >= TIMESTAMP '2019-07-01'
)
