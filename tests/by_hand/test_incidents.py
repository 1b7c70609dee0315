"""Edge-case tests for the collision, warning and incident location queries."""

from __future__ import annotations

import math

from roadtally.functions.clock import DAY, HOUR
from roadtally.sources.schemas import (
    ACCELERATIONS,
    COLLISIONS,
    ENGINE,
    PERIODIC,
    REALTIME,
    WARNINGS,
)
from tests.by_hand.cases import JANUARY, TICK, timestamp_at, fix, make_row
from tests.rows import NAN


def test_collision_lookback_bounds_are_inclusive(expect):
    speeds = {-293 - TICK: 99, -293: 80, 5: NAN, 7: 30, 7 + TICK: 99}
    warning_types = {7 - DAY - TICK: "OLD", 7 - DAY: "OIL", 7: "ABS", 8: "LATE"}
    expect(
        "collision_context",
        {
            COLLISIONS: [
                make_row(7, damage=5),
                make_row(7, damage=NAN),
                make_row(7, "other"),
            ],
            REALTIME: [
                make_row(seconds, vehicle_speed=speed)
                for seconds, speed in speeds.items()
            ],
            ACCELERATIONS: [make_row(-293), make_row(-293), make_row(8)],
            WARNINGS: [
                make_row(seconds, type=name) for seconds, name in warning_types.items()
            ],
        },
        ("car", timestamp_at(7), 5.0, 2, 80.0, 30.0, 2, ["ABS", "OIL"]),
        ("other", timestamp_at(7), None, 0, None, None, 0, []),
    )


def test_nearby_vehicles_are_within_one_kilometre_and_ten_minutes(expect):
    def make_fix_north(seconds, metres, vehicle_id):
        return fix(seconds, 37 + math.degrees(metres / 6_371_000), 127, vehicle_id)

    collision_fixes = [fix(-293, 37, 127), fix(307, 38, 127)]
    other_fixes = [
        make_fix_north(607, 999.9, "edge"),
        make_fix_north(-593, -400, "twice"),
        make_fix_north(7, 500, "twice"),
    ]
    other_fixes += [
        make_fix_north(7, 1_000.1, "far"),
        make_fix_north(607 + TICK, 1, "late"),
    ]
    tables = {
        COLLISIONS: [make_row(7), make_row(HOUR)],
        PERIODIC: collision_fixes + other_fixes,
    }
    expect(
        "collision_nearby_vehicles",
        tables,
        ("car", timestamp_at(7), 37.0, 127.0, 2, 400.0),
    )


def test_event_location_is_nearest_gps_fix_or_null(expect):
    expect(
        "incident_location_grid",
        {
            PERIODIC: [fix(0, 1, 1), fix(600, -0.001, 2)],
            ACCELERATIONS: [make_row(300), make_row(300), make_row(301)],
            COLLISIONS: [make_row(900), make_row(900 + TICK)],
        },
        (128, 128, 1, 1, 1, 0),
        (-1, 256, 1, 1, 1, 1),
        (None, None, 0, 0, 0, 1),
    )


def test_hotspot_cells_connect_diagonally_but_not_through_cells_below_threshold(expect):
    cells = [(10, 11)] * 2 + [(11, 10)] * 3 + [(12, 10)] + [(13, 10)] * 2
    gps_fixes = [
        fix(n * HOUR, lat / 512, lon / 512) for n, (lat, lon) in enumerate(cells)
    ]
    expect(
        "acceleration_hotspot_zones",
        {
            PERIODIC: gps_fixes,
            ACCELERATIONS: [make_row(n * HOUR) for n in range(len(cells))],
        },
        (10, 11, 2, 10, 11, 2, 5),
        (11, 10, 3, 10, 11, 2, 5),
        (13, 10, 2, 13, 10, 1, 2),
    )


def test_zero_distance_vehicle_has_null_rates_and_is_excluded_from_fleet_rate(expect):
    odometer_rows = [make_row(0, total_distance=value) for value in (0, 100, 600)] + [
        make_row(0, "parked")
    ]
    expect(
        "event_rates_per_distance",
        {
            ENGINE: odometer_rows,
            ACCELERATIONS: [
                make_row(1),
                make_row(1),
                make_row(2),
                make_row(1, "parked"),
            ],
        },
        ("car", JANUARY, 500, 2, 0, 4.0, 0.0, 4.0),
        ("parked", JANUARY, 0, 1, 0, None, None, 4.0),
    )


def test_warnings_ten_minutes_apart_form_one_episode(expect):
    expect(
        "warning_episodes",
        {
            WARNINGS: [make_row(seconds, type="ABS") for seconds in (0, 0, 600, 1_500)]
            + [make_row(900)]
        },
        ("car", "ABS", timestamp_at(0), timestamp_at(600), 2, 1, None),
        ("car", "ABS", timestamp_at(1_500), timestamp_at(1_500), 1, 2, 0.25),
    )


def test_follow_up_warning_is_strictly_later_and_within_one_day(expect):
    oil_warnings = [
        make_row(seconds, type="OIL") for seconds in (-TICK, 0, DAY - 1, DAY)
    ]
    tables = {
        WARNINGS: [
            *oil_warnings,
            make_row(DAY, type="ABS"),
            make_row(5, "other", type="ABS"),
        ]
    }
    expect("warning_follow_ups", tables, ("OIL", "ABS", 2, 1, 4, 0.5))


def test_readings_in_hour_before_warning_are_compared_with_fleet_baseline(expect):
    voltages = {-HOUR - TICK: 14, -HOUR: 10, -5: 255, 0: 10, 60: 14}
    tables = {
        PERIODIC: [
            make_row(seconds, battery_voltage=value)
            for seconds, value in voltages.items()
        ],
        WARNINGS: [make_row(0, type="BATTERY"), make_row(120, type="BATTERY")],
    }
    expect(
        "sensors_before_warnings",
        tables,
        ("BATTERY", "battery_voltage", 1, 10.0, 12.0, -1.0),
    )
