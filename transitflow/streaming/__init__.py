"""Structured Streaming jobs that keep the stored tables up to date as feeds arrive."""
