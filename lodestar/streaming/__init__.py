"""Structured Streaming versions of the line-level loads."""
