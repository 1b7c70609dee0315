"""Edge-case tests for the data quality reports."""

from __future__ import annotations

import math

import pytest

from roadtally.functions.clock import DAY, HOUR
from roadtally.operators.skew import SKEW_THRESHOLD_CONF
from roadtally.sources.schemas import (
    ACCELERATIONS,
    COLLISIONS,
    ENGINE,
    PERIODIC,
    REALTIME,
)
from tests.by_hand.cases import (
    MIDNIGHT,
    TICK,
    TODAY,
    timestamp_at,
    day,
    fix,
    on,
    make_row,
)
from tests.comparison import assert_same_rows
from tests.rows import INF, NAN, utc
from tests.settings import session_settings


def test_arrival_lag_uses_local_midnight_as_day_boundary(expect):
    late_rows = [make_row(-days * DAY, days_late=days) for days in (2, 5, 9)]
    boundary_rows = [
        make_row(MIDNIGHT - TICK),
        make_row(MIDNIGHT, days_late=-1),
        make_row(-MIDNIGHT - TICK, days_late=1),
    ]
    tables = {ENGINE: [*late_rows, *boundary_rows, {**make_row(0), "timestamp": None}]}
    expect("arrival_lag_report", tables, ("engine_status", TODAY, 7, 1, 4, 1, 1, 2, 9))


def test_score_requires_engine_data_and_complete_coverage_requires_driving(expect):
    shared_rows = [make_row(0, "fast"), make_row(0, "slow")]
    realtime_rows = [on(0, "fast", vehicle_speed=1.5), on(0, "slow", vehicle_speed=1)]
    expect(
        "score_input_coverage",
        {
            ENGINE: shared_rows,
            PERIODIC: shared_rows,
            REALTIME: realtime_rows,
            ACCELERATIONS: [make_row(0, "other")] * 2,
        },
        ("fast", TODAY, 1, 1, 1, 1, 0, "complete"),
        ("slow", TODAY, 1, 1, 0, 1, 0, "defaulted"),
        ("other", TODAY, 0, 0, 0, 0, 2, "unscored"),
    )


def test_reporting_gaps_exceed_three_days_and_ignore_clock_faults(expect):
    expect(
        "reporting_gaps",
        {
            ENGINE: [
                make_row(0),
                make_row(145 * HOUR),
                make_row(45 * HOUR, "silent"),
                make_row(73 * HOUR, "recent"),
            ],
            PERIODIC: [
                make_row(72 * HOUR),
                make_row(100 * HOUR, "silent", days_late=-1),
            ],
        },
        ("car", timestamp_at(72 * HOUR), timestamp_at(145 * HOUR), 73.0),
        ("silent", timestamp_at(45 * HOUR), None, 100.0),
    )


@pytest.mark.parametrize("crowded_rows", ["100000", "1"])
def test_deduplication_preserves_exact_values_of_first_arrival(
    spark, run, crowded_rows
):
    readings = [
        make_row(0, days_late=2, vehicle_speed=0.0),
        make_row(0, days_late=1, vehicle_speed=-0.0),
    ]
    readings += [make_row(0, vehicle_speed=NAN)] * 2 + [
        make_row(9, vehicle_speed=-0.0)
    ] * 3
    readings += [make_row(9, None, vehicle_speed=1), make_row(9, None, vehicle_speed=2)]
    with session_settings(spark, {SKEW_THRESHOLD_CONF: crowded_rows}):
        result_df = run("realtime_deduplicate", {REALTIME: readings})
    assert_same_rows(
        result_df.selectExpr(
            "string(vehicle_speed)", "folder_date", "copies", "conflicting"
        ),
        [("-0.0", day(1), 2, True), ("NaN", TODAY, 2, True), ("-0.0", TODAY, 3, False)]
        + [("1.0", TODAY, 1, False), ("2.0", TODAY, 1, False)],
    )


def test_detects_shared_id_when_positions_in_one_window_span_over_quarter_degree(
    expect,
):
    gps_fixes = [fix(0, 37, 127), fix(299, 37.25, 127), fix(10, 0, 0)]
    gps_fixes += [fix(300, 37, 127), fix(599, 37, 127.5)]
    expect(
        "shared_id_detection",
        {PERIODIC: gps_fixes},
        ("car", 2, 1, 0.5, timestamp_at(300), timestamp_at(300)),
    )


def test_counter_deltas_span_day_boundaries_and_resets(expect):
    readings = [(0, 10), (60, 12), (60, 15), (DAY, 17), (DAY + 60, 3), (DAY + 120, 4)]
    expect(
        "counter_reset_totals",
        {ENGINE: [make_row(seconds, dct_count=count) for seconds, count in readings]},
        ("car", TODAY, "dct_count", 5, 0, 5),
        ("car", day(1), "dct_count", 6, 1, 14),
    )


def test_stuck_sensor_requires_ten_identical_readings_without_long_gaps(expect):
    stuck_readings = [
        on(120 * n, coolant_temp=90, engine_temp=80 + n // 9) for n in range(10)
    ]
    other_readings = [on(30, coolant_temp=NAN), on(1_200 + TICK, coolant_temp=90)]
    expected = "car", "coolant_temp", timestamp_at(0), timestamp_at(1_080), 90.0, 10
    expect("stuck_sensor_runs", {REALTIME: stuck_readings + other_readings}, expected)


def test_classifies_each_clock_fault_type(expect):
    timestamps = [
        None,
        utc("1970-03-01"),
        timestamp_at(7_168 * DAY),
        timestamp_at(DAY),
        timestamp_at(-31 * DAY),
        timestamp_at(-30 * DAY),
    ]
    readings = [{**make_row(0), "timestamp": timestamp} for timestamp in timestamps]
    faults = "undated", "reset_to_1970", "gps_week_rollover", "ahead", "far_behind"
    expected = (("car", fault, 1, TODAY, TODAY, 0.125) for fault in faults)
    expect(
        "clock_faults",
        {ENGINE: readings, COLLISIONS: [make_row(0), make_row(1)]},
        *expected,
    )


def test_column_profile_statistics_use_only_finite_values(run):
    collisions = [
        make_row(0, None, damage=value) for value in (0.0, -0.0, 6, None, NAN, INF)
    ]
    result_df = run("sensor_column_profile", {COLLISIONS: collisions}).filter(
        "source = 'collision'"
    )
    assert_same_rows(
        result_df, [("collision", "damage", 6, 1, 2, 2, 0.0, 6.0, 2.0, math.sqrt(8))]
    )
