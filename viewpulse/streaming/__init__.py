"""Structured Streaming jobs over pull rows."""
