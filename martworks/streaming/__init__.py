"""Structured Streaming jobs over the raw insert feeds."""
