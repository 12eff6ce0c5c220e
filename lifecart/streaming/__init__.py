"""Structured Streaming jobs over the order and review tables."""
