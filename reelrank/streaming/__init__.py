"""Structured Streaming over the rating feed."""
