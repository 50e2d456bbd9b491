"""Structured Streaming jobs over landing folders of sales extract files."""
