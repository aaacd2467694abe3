"""Structured Streaming jobs that keep persisted tables up to date without dropping late data."""
