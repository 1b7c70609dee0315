"""Geospatial column expressions based on a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371


def has_gps_fix() -> Column:
    """Check for a valid GPS fix. Receivers without one report (0, 0) or out-of-range values."""
    return expr(
        "location_latitude BETWEEN -90 AND 90 AND location_longitude BETWEEN -180 AND 180"
        " AND NOT (location_latitude = 0 AND location_longitude = 0)"
    )


def great_circle_km(from_lat: str, from_lon: str, to_lat: str, to_lon: str) -> Column:
    """Return the haversine distance in km between two positions given in degrees."""
    lat_term = f"pow(sin(radians({to_lat} - {from_lat}) / 2), 2)"
    lon_term = f"pow(sin(radians({to_lon} - {from_lon}) / 2), 2)"
    haversine = (
        f"{lat_term} + cos(radians({from_lat})) * cos(radians({to_lat})) * {lon_term}"
    )
    has_coordinates = f"isnotnull({from_lat} + {from_lon} + {to_lat} + {to_lon})"
    distance = f"{2 * EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1D)))"
    return expr(f"CASE WHEN {has_coordinates} THEN {distance} END")


def grid_cell(degrees: str, cells_per_degree: int) -> Column:
    """Return the grid row or column index for a latitude or longitude."""
    return expr(f"floor({degrees} * {cells_per_degree})")


def cartesian_km(latitude: str, longitude: str) -> dict[str, Column]:
    """Return Earth-centred x, y and z, avoiding discontinuities at the antimeridian and poles."""
    lat = f"radians({latitude})"
    lon = f"radians({longitude})"
    return {
        "x": expr(f"{EARTH_RADIUS_KM} * cos({lat}) * cos({lon})"),
        "y": expr(f"{EARTH_RADIUS_KM} * cos({lat}) * sin({lon})"),
        "z": expr(f"{EARTH_RADIUS_KM} * sin({lat})"),
    }
