"""Structured Streaming jobs that read from the landing zone and resume from a checkpoint."""
