"""Structured Streaming jobs over landed modern editions."""
