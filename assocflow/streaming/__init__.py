"""Structured Streaming versions of the cleaning and profiling jobs."""
