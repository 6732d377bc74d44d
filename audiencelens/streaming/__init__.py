"""Structured Streaming versions of the summary, day-by-app and profile jobs."""
