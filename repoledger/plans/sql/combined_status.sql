SELECT * FROM commit_states
