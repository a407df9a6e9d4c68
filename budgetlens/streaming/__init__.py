"""Structured Streaming jobs for publishing and loading metrics."""
