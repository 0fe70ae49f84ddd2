"""Streaming jobs that update tables from incoming trip files with exactly-once semantics across restarts."""
