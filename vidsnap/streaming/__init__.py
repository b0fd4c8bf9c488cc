"""Structured Streaming jobs over captures arriving as files."""
