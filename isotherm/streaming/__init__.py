"""Structured Streaming queries over the readings topic."""
