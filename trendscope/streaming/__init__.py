"""Continuous versions of the cleaning and counting jobs (Structured Streaming)."""
