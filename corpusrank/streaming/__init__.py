"""Structured Streaming jobs that keep counts, models and indexes current as rows arrive."""
