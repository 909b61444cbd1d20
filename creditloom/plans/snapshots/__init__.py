"""Daily portfolio snapshots and their history."""
