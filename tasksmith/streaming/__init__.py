"""Structured Streaming versions of the write and statistics jobs."""
