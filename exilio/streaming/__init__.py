"""Structured Streaming jobs over extract files that keep landing."""
