SELECT event_id, repo_id, action, integer_at(payload, 'number') AS number, integer_at(pull, 'id') AS pull_id,
       text_at(pull, 'state') AS state, text_at(pull, 'title') AS title, text_at(pull, 'user.login') AS user_login,
       flag_at(pull, 'draft') AS draft, flag_at(pull, 'merged') AS merged, integer_at(pull, 'additions') AS additions,
       integer_at(pull, 'deletions') AS deletions, integer_at(pull, 'changed_files') AS changed_files,
       text_at(pull, 'head.label') AS head_label, text_at(pull, 'head.sha') AS head_sha,
       text_at(pull, 'base.ref') AS base_ref, integer_at(pull, 'base.repo.id') AS base_repo_id,
       time_at(pull, 'created_at') AS created_at, time_at(pull, 'merged_at') AS merged_at,
       len(list_at(pull, 'labels')) AS n_labels
FROM (SELECT *, json_extract(payload, '$.pull_request') AS pull FROM stored_events WHERE type = 'PullRequestEvent')
