"""Valid ranges for sensor readings. Faulty sensors send out-of-range error codes such as 255."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

WHEELS = ("tpms_front_left", "tpms_front_right", "tpms_rear_left", "tpms_rear_right")

# Inclusive (min, max) bounds for each sensor, in its native unit.
PLAUSIBLE_RANGES = {
    "vehicle_speed": (0, 254),
    "engine_rpm": (0, 12_000),
    "throttle_position": (0, 100),
    "brake_pressure": (0, 250),
    "engine_coolant_temp": (-30, 150),
    "transmission_oil_temp": (-30, 150),
    "temperature_ambient": (-39, 60),
    "temperature_cabin": (-39, 90),
    "battery_voltage": (5, 20),
    "alternator_output": (5, 20),
    **dict.fromkeys(WHEELS, (1, 1000)),
}


def plausible(sensor: str) -> Column:
    """Return the sensor reading, or null if it is missing, NaN or an out-of-range error code."""
    low, high = PLAUSIBLE_RANGES[sensor]
    return expr(f"if({sensor} >= {low} AND {sensor} <= {high}, {sensor}, NULL)")
