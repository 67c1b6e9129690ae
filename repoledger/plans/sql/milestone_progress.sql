WITH milestones AS (
    SELECT integer_at(payload, 'milestone.id') AS milestone_id, repo_id, text_at(payload, 'milestone.title') AS title,
           time_at(payload, 'milestone.due_on') AS due_on, integer_at(payload, 'milestone.open_issues') AS open_issues,
           integer_at(payload, 'milestone.closed_issues') AS closed_issues,
           closed_issues / nullif(CAST(open_issues AS HUGEINT) + closed_issues, 0) AS completeness
    FROM deliveries
    WHERE event_name = 'milestone' AND repo_id IS NOT NULL AND milestone_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY milestone_id ORDER BY received_at DESC, delivery_id DESC) = 1
        AND action IS DISTINCT FROM 'deleted' AND text_at(payload, 'milestone.state') = 'open'
)
SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY due_on NULLS LAST, milestone_id) AS due_position,
       row_number() OVER (PARTITION BY repo_id ORDER BY completeness NULLS LAST, milestone_id) AS completeness_position
FROM milestones
