"""Models trained on historical fleet data and applied to current data."""
