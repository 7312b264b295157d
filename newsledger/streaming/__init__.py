"""Structured Streaming jobs that keep stored tables in sync with the source logs."""
