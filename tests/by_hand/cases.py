"""Helpers for building test rows with timestamps relative to noon on a fixed local date."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from roadtally.sources.schemas import SCORE_COLUMNS
from tests.rows import telemetry_row, utc

TODAY = date(2024, 1, 20)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)

# Timestamp resolution and the offset from noon to local midnight, both in seconds.
TICK, MIDNIGHT = 0.000001, 12 * 3600


def timestamp_at(seconds: float) -> datetime:
    return utc("2024-01-20 12:00", seconds)


def day(offset: int) -> date:
    return TODAY + timedelta(days=offset)


def make_row(
    seconds: float, vehicle_id: str | None = "car", days_late: int = 0, **values
) -> dict:
    return telemetry_row(vehicle_id, timestamp_at(seconds), days_late, **values)


def on(seconds: float, vehicle_id: str | None = "car", **values) -> dict:
    return make_row(
        seconds,
        vehicle_id,
        engine_status_ignition="ON",
        gear_position_mode="D",
        **values,
    )


def fix(
    seconds: float, latitude: float, longitude: float, vehicle_id: str = "car"
) -> dict:
    return make_row(
        seconds, vehicle_id, location_latitude=latitude, location_longitude=longitude
    )


def make_score_row(
    vehicle_id: str, day_offset: int, final_score: float | None, **components
) -> dict:
    key = {"vehicle_id": vehicle_id, "analysis_date": day(day_offset)}
    return (
        key
        | dict.fromkeys(SCORE_COLUMNS, 100)
        | {"final_score": final_score}
        | components
    )
