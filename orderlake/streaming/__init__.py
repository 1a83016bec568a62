"""Structured Streaming jobs: landing, draining, file arrival and live metrics."""
