SELECT repo_id, number, state, title, comments, text_at(issue, 'assignee.login') AS assignee, event_id AS last_event_id
FROM current_issues
