"""Structured Streaming jobs over order exports as they arrive."""
