SELECT repo_id, text_at(repository, 'full_name') AS full_name, text_at(repository, 'owner.login') AS owner_login,
       text_at(repository, 'description') AS description, text_at(repository, 'language') AS language,
       text_at(repository, 'default_branch') AS default_branch, flag_at(repository, 'fork') AS is_fork,
       integer_at(repository, 'stargazers_count') AS stargazers_count, time_at(repository, 'created_at') AS created_at,
       received_at AS seen_at, n_snapshots
FROM current_repositories
