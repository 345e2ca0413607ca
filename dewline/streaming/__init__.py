"""Restartable Structured Streaming jobs that consume files from the landing zone."""
