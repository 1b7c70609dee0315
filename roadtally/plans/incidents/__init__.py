"""Temporal and spatial analysis of collisions, warning lights and sudden accelerations."""
