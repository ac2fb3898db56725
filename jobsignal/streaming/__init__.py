"""Structured Streaming jobs over the change logs and the action log."""
