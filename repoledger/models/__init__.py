"""Models trained on the activity log and evaluated with a time-based train/test split."""
