"""Structured Streaming jobs over the chat topic."""
