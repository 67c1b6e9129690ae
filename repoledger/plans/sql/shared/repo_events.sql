SELECT * FROM stored_events WHERE repo_id <> 0
