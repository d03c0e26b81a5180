"""Structured Streaming jobs that can be stopped and restarted without data loss or duplicates."""
