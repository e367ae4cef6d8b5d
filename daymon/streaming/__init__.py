"""Structured Streaming jobs: running totals, export feed, live audit log."""
