"""Structured Streaming jobs over the gift-line stream."""
