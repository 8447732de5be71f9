"""Structured Streaming jobs: the live conditions pipeline, record copies and the change log."""
