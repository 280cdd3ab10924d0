"""Structured Streaming jobs. Each takes source and sink locations and returns the started query."""
