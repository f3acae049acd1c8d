"""Structured Streaming jobs over node exports that arrive as files."""
