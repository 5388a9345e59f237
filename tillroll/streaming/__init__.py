"""Structured Streaming jobs over the change topics."""
