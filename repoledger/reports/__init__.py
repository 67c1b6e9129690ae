"""Reports on the activity log, computed across all repositories and accounts."""
