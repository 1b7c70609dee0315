"""Approximate fleet metrics computed from fixed-size sketches."""
