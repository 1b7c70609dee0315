"""Skew-tolerant DataFrame operators that Spark lacks. No key's rows need to fit in one task."""
