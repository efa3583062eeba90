"""Structured Streaming queries with exactly-once processing across restarts."""
