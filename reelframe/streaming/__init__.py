"""Structured Streaming jobs over the ratings event stream."""
