"""Structured Streaming jobs. Each consumes streaming DataFrames and incrementally updates a stored table."""
