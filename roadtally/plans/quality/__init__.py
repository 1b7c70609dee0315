"""Data quality checks for late, missing, duplicate and invalid feed records."""
