"""Structured Streaming jobs over arriving news and case files."""
