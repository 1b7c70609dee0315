"""Sensor time series: alignment, resampling, statistics and wear detection."""
