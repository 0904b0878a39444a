"""Structured Streaming jobs that can be restarted without data loss or duplicates."""
