"""Structured Streaming jobs that keep facts and summaries current as rows arrive."""
