"""Idempotent batch jobs that read from the landing zone, run a plan and write tables."""
