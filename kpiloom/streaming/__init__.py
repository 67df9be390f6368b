"""Structured Streaming versions of the clean, fact and dimension jobs."""
