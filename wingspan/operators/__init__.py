"""Reusable DataFrame operators composed from built-in Spark operations."""
