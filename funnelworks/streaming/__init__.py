"""Structured Streaming jobs that incrementally update stored tables and handle arbitrarily late data."""
