"""Generate a small synthetic fleet dataset consisting mostly of edge cases.

Rows are spaced exactly at, or one microsecond past, the gap thresholds used by the analyses. They
cross local midnight and month boundaries, and include coordinates at the poles and the date line,
duplicates, conflicting records, nulls, NaN, infinities and error codes. The data is skewed: one
vehicle ID accounts for about a third of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, datetime, timedelta
from random import Random

from roadtally.sources.schemas import (
    ACCELERATIONS,
    COLLISIONS,
    ENGINE,
    HABITS,
    PERIODIC,
    REAL,
    REALTIME,
    SCORES,
    WARNINGS,
    WHOLE,
    Feed,
    TableSpec,
)
from tests.rows import INF, NAN, to_local_date, utc

SHARED_ID = "VH-00000000"
IDS = [SHARED_ID] * 5 + [
    "VH-A",
    "VH-A",
    "VH-B",
    "vh-a",
    " VH-A",
    "",
    "차량-1",
    "x" * 200,
    None,
]

_START_TIMES = [
    "1969-12-31 23:52:00.250",
    "2024-01-16 05:50",
    "2024-01-19 23:50",
    "2024-01-20 19:50",
    "2024-01-21 19:50",
    "2024-01-24 19:50",
    "2024-01-31 23:45",
    "2024-02-06 12:00",
    "2024-02-14 23:55",
    "2024-02-20 08:55",
    "2024-02-29 23:40",
    "2043-06-01 12:00",
]
_COORDINATES = [(36.25, 127.875)] * 4
_COORDINATES += [(0.0, 179.996), (-0.002, -179.996), (89.996, 10.0), (-33.5, -70.5)]
_STEP_SECONDS = [30] * 30 + [
    0,
    0.000001,
    0.9,
    60,
    120,
    120.000001,
    150,
    300,
    300.000001,
    600,
    1800,
]
_DAYS_LATE = [0] * 40 + [-1, 1, 7, 8, 31]
_FEED_SAMPLING_RATES = {
    REALTIME: 0.95,
    PERIODIC: 0.4,
    ENGINE: 0.3,
    ACCELERATIONS: 0.25,
    COLLISIONS: 0.05,
    WARNINGS: 0.15,
}
_STRING_VALUES = {
    "engine_status_ignition": ["ON"] * 24 + ["OFF"] * 3 + ["on", " ON", "ACC", None],
    "gear_position_mode": ["D"] * 12 + ["P", "R", "d", None],
    "side_brake_status": ["OFF"] * 12 + ["ON", "해제됨", None],
    "type": [
        "BATTERY",
        "BATTERY",
        "ABS",
        "ENGINE_CHECK",
        "abs",
        "",
        "경고",
        "DUMP" * 10,
        None,
    ],
}
_NUMERIC_VALUES = {
    "vehicle_speed": [0.0, 1.0, 1.5, 20.0, 39.5, 60.0, 255.0],
    "coolant_temp": [90.0, 99.5, 100.0, 104.5, 105.0, 111.0],
    "fuel_level": [0.0, 20.0, 30.0, 30.25, 75.0, 100.0, 255.0],
    "engine_rpm": [-1, 0, 499, 500, 3000, 3001, 5200, 16383],
    "final_score": [0.0, 55.5, 70.0, 70.0, 79.75, 79.75, 80.0, 100.0, 101.0, -1.0],
}


def generate_edge_case_tables(seed: int = 0) -> dict[Feed | TableSpec, list[dict]]:
    """Generate rows for all eight tables in random order."""
    rng = Random(seed)
    tables = {feed: [] for feed in _FEED_SAMPLING_RATES}
    for start_time in _START_TIMES:
        for vehicle_id in rng.sample(IDS, 7):
            for feed, row in _generate_trip(rng, vehicle_id, utc(start_time)):
                tables[feed] += [row] * rng.choice([1] * 60 + [2, 2, 3, 20])
                if rng.random() < 0.02:
                    tables[feed].append(
                        {**row, "folder_date": row["folder_date"] + timedelta(7)}
                    )
    days = [date(2023, 12, 10) + timedelta(offset) for offset in range(43)]
    months = [date(2023, 10, 1), date(2023, 12, 1), date(2024, 1, 1), date(2024, 2, 1)]
    tables[SCORES] = _generate_table_rows(rng, SCORES, [*days, date(2024, 2, 29)])
    tables[HABITS] = _generate_table_rows(rng, HABITS, months)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_trip(
    rng: Random, vehicle_id: str | None, event_time: datetime
) -> Iterator[tuple[Feed, dict]]:
    latitude, longitude = rng.choice(_COORDINATES)
    coolant_temp = 90.0
    for _ in range(rng.choice([1, 15, 40, 40])):
        if rng.random() < 0.12:
            coolant_temp = rng.choice(_NUMERIC_VALUES["coolant_temp"])
        for feed, sampling_rate in _FEED_SAMPLING_RATES.items():
            if rng.random() >= sampling_rate:
                continue
            day = (
                to_local_date(event_time)
                if event_time.year == 2024
                else date(2024, 1, 20)
            )
            row = {column.name: _random_value(rng, column) for column in feed.payload}
            row["vehicle_id"] = vehicle_id
            row["timestamp"] = event_time if rng.random() < 0.98 else None
            row["folder_date"] = day + timedelta(rng.choice(_DAYS_LATE))
            if rng.random() < 0.92:
                row["coolant_temp"] = coolant_temp
                row["location_latitude"] = latitude + rng.randint(-3, 3) / 512
                row["location_longitude"] = longitude + rng.randint(-3, 3) / 512
            elif rng.random() < 0.5:
                row["location_latitude"] = row["location_longitude"] = 0.0
            yield feed, row
        event_time += timedelta(seconds=rng.choice(_STEP_SECONDS))


def _generate_table_rows(
    rng: Random, table: TableSpec, dates: list[date]
) -> list[dict]:
    vehicle_ids = sorted({*filter(None, IDS), "", *(f"VH-{n}" for n in range(14))})
    return [
        {c.name: _random_value(rng, c) for c in table.schema}
        | dict(zip(table.key, (vehicle_id, day)))
        for vehicle_id in vehicle_ids
        for day in dates
        if rng.random() < 0.85
    ]


def _random_value(rng: Random, column) -> object:
    """Return a random value for the column.

    Finite doubles are multiples of 0.25, so their sums are exact regardless of summation order.
    """
    if column.dataType not in (REAL, WHOLE):
        return rng.choice(_STRING_VALUES.get(column.name, [None]))
    if rng.random() < 0.04:
        special_values = [None, None, NAN, INF, -INF, -0.0]
        return rng.choice(special_values) if column.dataType == REAL else None
    if column.name in _NUMERIC_VALUES:
        return rng.choice(_NUMERIC_VALUES[column.name])
    if column.dataType == WHOLE:
        return rng.choice([0, 1, 2, 2, 3, 5, 8, 60])
    return round(rng.gauss(70, 30 if rng.random() < 0.1 else 3) * 4) / 4
