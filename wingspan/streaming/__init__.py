"""Structured Streaming jobs: the same transformations as batch, run incrementally."""
