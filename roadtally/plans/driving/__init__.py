"""Vehicle usage analyses: trips, time, distance, fuel and routes."""
