"""Structured Streaming versions of the corpus counting jobs."""
