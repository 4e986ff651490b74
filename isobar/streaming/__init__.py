"""Structured Streaming jobs over landed feed responses."""
