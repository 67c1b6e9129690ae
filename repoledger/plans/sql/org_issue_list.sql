SELECT request, org_id, user_id, repo_id, number,
       row_number() OVER (PARTITION BY request, org_id, user_id
                          ORDER BY sorted_by DESC NULLS LAST, repo_id, number DESC) AS position,
       title, state
FROM (
    SELECT 'assigned' AS request, epoch_us(time_at(issue, 'created_at')) AS sorted_by,
           unnest(list_distinct(list_append(
               list_transform(list_at(issue, 'assignees'), lambda one: integer_at(one, 'id')),
               integer_at(issue, 'assignee.id')))) AS user_id, *
    FROM current_issues WHERE state = 'open'
    UNION ALL
    SELECT 'open', epoch_us(time_at(issue, 'updated_at')), 0, * FROM current_issues WHERE state = 'open'
    UNION ALL
    SELECT 'bugs', comments, 0, * FROM current_issues
    WHERE list_contains(list_transform(list_at(issue, 'labels'), lambda label: text_at(label, 'name')), 'bug')
      AND time_at(issue, 'updated_at') >= TIMESTAMP '2019-07-01'
) JOIN (SELECT event_id, org_id FROM stored_events WHERE org_id IS NOT NULL) USING (event_id)
