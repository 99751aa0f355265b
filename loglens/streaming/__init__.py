"""Structured Streaming jobs over landing log files."""
