"""Structured Streaming jobs over the arriving visit records."""
