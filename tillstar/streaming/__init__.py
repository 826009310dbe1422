"""Structured Streaming jobs triggered by landed files."""
