"""Spark jobs that turn connected-car telemetry into vehicle scores, habits and fleet reports."""

__version__ = "0.1.0"
