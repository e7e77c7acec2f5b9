"""Structured Streaming jobs that keep tickets current from change logs."""
