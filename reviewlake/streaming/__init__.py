"""Structured Streaming jobs over arriving exports and landing events."""
