"""Incremental and streaming jobs that keep their progress across restarts."""
