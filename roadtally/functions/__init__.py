"""Column expressions shared by all jobs: local time, rounding, geospatial and row filters."""
