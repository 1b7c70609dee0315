"""Filter predicates for telemetry rows. String comparisons require an exact match."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from roadtally.functions.numeric import finite

# A vehicle counts as moving above this speed, in km/h.
MOVING_SPEED = 1


def has_vehicle_and_timestamp() -> Column:
    """Check whether `vehicle_id` and `timestamp` are both non-null."""
    return expr("vehicle_id IS NOT NULL AND timestamp IS NOT NULL")


def ignition_on() -> Column:
    """Check whether the ignition is on."""
    return expr("engine_status_ignition = 'ON'")


def ignition_off() -> Column:
    """Check whether the ignition is off. States such as 'ACC' are neither on nor off."""
    return expr("engine_status_ignition = 'OFF'")


def is_moving() -> Column:
    """Check for movement with the ignition on. Excludes NaN, which Spark sorts above any number."""
    return ignition_on() & expr(
        f"vehicle_speed > {MOVING_SPEED} AND NOT isnan(vehicle_speed)"
    )


def moving_speed() -> Column:
    """Return the speed if it is finite and the vehicle is moving, otherwise null."""
    return when(is_moving(), finite("vehicle_speed"))


def is_driving() -> Column:
    """Check whether the vehicle is moving in gear D."""
    return is_moving() & expr("gear_position_mode = 'D'")
