"""Pipelines for daily vehicle scores and monthly driving habits."""
