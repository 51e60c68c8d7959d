"""Structured Streaming versions of the upload job and of the run-state table."""
