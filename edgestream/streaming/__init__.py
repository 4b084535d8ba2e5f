"""Structured Streaming jobs built from the same DataFrame operators as batch."""
