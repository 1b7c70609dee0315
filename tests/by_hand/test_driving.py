"""Edge-case tests for the trip, distance and usage queries."""

from __future__ import annotations

import math
from itertools import product

from roadtally.functions.clock import DAY, HOUR
from roadtally.sources.schemas import (
    ACCELERATIONS,
    COLLISIONS,
    ENGINE,
    PERIODIC,
    REALTIME,
)
from tests.by_hand.cases import (
    JANUARY,
    MIDNIGHT,
    TICK,
    TODAY,
    timestamp_at,
    day,
    fix,
    on,
    make_row,
)
from tests.rows import NAN

DUSK = 8 * HOUR


def test_journey_requires_two_gps_fixes_within_ten_minutes(expect):
    gps_fixes = [fix(0, 1, 1), fix(600, 2, -0.01), fix(1_200 + TICK, 5, 5)]
    gps_fixes += [fix(HOUR, 1.03, 1), fix(HOUR + 120, 2, -0.02)]
    expect(
        "origin_destination_flows", {PERIODIC: gps_fixes}, (32, 32, 64, -1, 2, 1, 6.0)
    )


def test_distance_excludes_gps_jumps_and_long_gaps(expect):
    gps_fixes = [
        fix(0, 10, 5),
        fix(600, 10.25, 5),
        fix(660, 11, 5),
        fix(1_261, 11.1, 5),
    ]
    odometer_rows = [make_row(0, total_distance=value) for value in (0, 100, 130)]
    expected = "car", TODAY, 4, 1, 6371 * math.radians(0.25), 30
    expect("gps_distance_daily", {PERIODIC: gps_fixes, ENGINE: odometer_rows}, expected)


def test_trip_ends_at_ignition_off_or_after_thirty_minute_gap(expect):
    def off(seconds, **values):
        return make_row(seconds, engine_status_ignition="OFF", **values)

    start, end = MIDNIGHT - 900, MIDNIGHT + 900
    events = [
        on(start, total_distance=7),
        off(end, total_distance=19),
        on(end, total_distance=0),
    ]
    expect(
        "ignition_trips",
        {ENGINE: [*events, off(end + 5), on(0), off(1_800 + TICK)]},
        ("car", timestamp_at(start), timestamp_at(end), 1_800.0, 3, True, 12),
        ("car", timestamp_at(0), timestamp_at(0), 0.0, 1, False, None),
    )


def test_day_trip_bounds_are_inclusive(expect):
    speeds = {-TICK: 99, 0: 10, 5: 1, 6: NAN, 60: 40, 60 + TICK: 99}
    tables = {
        ENGINE: [on(0), on(60)],
        REALTIME: [
            on(seconds, vehicle_speed=speed) for seconds, speed in speeds.items()
        ],
        ACCELERATIONS: [make_row(60), make_row(60)],
        COLLISIONS: [make_row(61)],
    }
    expected = "car", TODAY, timestamp_at(0), timestamp_at(60), 4, 2, 25.0, 40.0, 2, 0
    expect("day_trip_driving_summary", tables, expected)


def test_driving_time_counts_intervals_up_to_two_minutes_by_start_time(expect):
    speeds = {
        DUSK - 20: 30,
        DUSK + 100: 30,
        DUSK + 130: 1,
        DUSK + 140: 30,
        DUSK + 261: 30,
    }
    readings = [on(seconds, vehicle_speed=speed) for seconds, speed in speeds.items()]
    expect(
        "driving_time_daily", {REALTIME: readings}, ("car", TODAY, 150.0, 10.0, 30.0)
    )


def test_usage_cube_includes_all_subtotals(expect):
    readings = [on(DUSK - TICK, vehicle_speed=10), on(DUSK, None, vehicle_speed=30)]
    totals = [
        (False, 1, 1, 10.0, 10.0),
        (True, 1, 0, 30.0, 30.0),
        (None, 2, 1, 20.0, 30.0),
    ]
    expected = (
        (month, weekday, *rest)
        for month, weekday, rest in product([JANUARY, None], [6, None], totals)
    )
    expect(
        "fleet_usage_cube", {REALTIME: [*readings, on(0, vehicle_speed=1)]}, *expected
    )


def test_speed_and_rpm_bins_include_lower_bound(expect):
    speed_rpm_pairs = [
        (20, 500),
        (39.9, 999),
        (19.9, 499),
        (20, 600),
        (255, 500),
        (20, None),
    ]
    expect(
        "speed_rpm_histogram",
        {
            REALTIME: [
                on(0, vehicle_speed=speed, engine_rpm=rpm)
                for speed, rpm in speed_rpm_pairs
            ]
        },
        ("car", JANUARY, 20, 500, 3, 0.75),
        ("car", JANUARY, 0, 0, 1, 0.25),
    )


def test_refuel_requires_fuel_level_increase_above_ten(expect):
    fuel_levels = {0: 50, 60: 60, 120: 255, 180: 35, DAY: 30, DAY + 60: 90}
    expect(
        "fuel_use_daily",
        {
            PERIODIC: [
                make_row(seconds, fuel_level=level)
                for seconds, level in fuel_levels.items()
            ]
        },
        ("car", TODAY, 0, 0.0, 15.0, 35.0),
        ("car", day(1), 1, 60.0, 5.0, 90.0),
    )
