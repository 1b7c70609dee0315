"""Boundary tests for sensor time series alignment, outlier detection and wear metrics."""

from __future__ import annotations

import math

import pytest

from roadtally.functions.clock import DAY
from roadtally.operators.skew import SKEW_THRESHOLD_CONF
from roadtally.plans.sensors.levels import sensor_baselines, sensor_outliers
from roadtally.sources.schemas import PERIODIC, REALTIME
from tests.by_hand.cases import JANUARY, TICK, timestamp_at, make_row
from tests.comparison import assert_same_rows
from tests.rows import NAN
from tests.settings import session_settings


def test_asof_join_uses_latest_periodic_values_within_five_minutes(run):
    periodic_rows = [
        make_row(-10, fuel_level=50),
        make_row(0, battery_voltage=12),
        make_row(0, battery_voltage=13),
    ]
    tables = {
        PERIODIC: periodic_rows,
        REALTIME: [make_row(-TICK), make_row(0), make_row(300), make_row(300 + TICK)],
    }
    aligned_df = run("realtime_with_periodic", tables)
    assert_same_rows(
        aligned_df.select(
            "timestamp", "periodic_time", "battery_voltage", "fuel_level"
        ),
        [
            (timestamp_at(-TICK), timestamp_at(-10), None, 50.0),
            (timestamp_at(300 + TICK), None, None, None),
        ]
        + [
            (timestamp_at(0), timestamp_at(0), 13.0, None),
            (timestamp_at(300), timestamp_at(0), 13.0, None),
        ],
    )


def test_minute_resample_interpolates_except_across_long_gaps(expect):
    voltages = {30: 10, 150: 14, 780: 12}
    expected = [
        (timestamp_at(60), 11.0),
        (timestamp_at(120), 13.0),
        (timestamp_at(780), 12.0),
    ]
    tables = {
        PERIODIC: [
            make_row(seconds, battery_voltage=value)
            for seconds, value in voltages.items()
        ]
    }
    expect(
        "minute_resample",
        tables,
        *(("car", "battery_voltage", *sample) for sample in expected),
    )


def test_correlation_uses_pairwise_complete_rows(run):
    pairs = [(1, 1), (2, 3), (3, 2), (9, NAN)]
    readings = [
        make_row(0, battery_voltage=a, fuel_level=b, temperature_cabin=20)
        for a, b in pairs
    ]
    assert_same_rows(
        run("sensor_correlations", {PERIODIC: readings}).filter("pair_count > 0"),
        [
            ("battery_voltage", "fuel_level", 3, 0.5),
            ("battery_voltage", "temperature_cabin", 4, None),
            ("fuel_level", "temperature_cabin", 3, None),
        ],
    )


def test_outliers_exceed_six_median_absolute_deviations(expect):
    readings = [make_row(0, battery_voltage=value) for value in (4, 9, 10, 11, 17)]
    expected = "car", "battery_voltage", 5, 10.0, 1.0, 0, 1, 10.2, 8.5
    expect("sensor_outliers", {PERIODIC: readings}, expected)


def test_baseline_removes_masked_outlier_in_next_iteration(expect):
    readings = [
        make_row(0, battery_voltage=value) for value in [9, 11] * 10 + [100, 10_000]
    ]
    expected = JANUARY, "battery_voltage", 22, 20, 2, 10.0, math.sqrt(20 / 19)
    expect("sensor_baselines", {PERIODIC: readings}, expected)


@pytest.mark.parametrize("query", [sensor_outliers, sensor_baselines])
def test_skew_handling_does_not_change_results(spark, sample_dir, query):
    expected = query(spark, sample_dir).collect()
    with session_settings(spark, {SKEW_THRESHOLD_CONF: "1"}):
        assert_same_rows(query(spark, sample_dir), expected)


def test_overheat_episode_starts_at_105_and_ends_below_100(expect):
    temperatures = {
        0: 104,
        30: 105,
        150: 100,
        180: 110,
        301: 104,
        330: 106,
        360: 99.9,
        390: 104,
    }
    expect(
        "overheat_episodes",
        {
            REALTIME: [
                make_row(seconds, coolant_temp=value)
                for seconds, value in temperatures.items()
            ]
        },
        ("car", timestamp_at(30), timestamp_at(180), 3, 110.0),
        ("car", timestamp_at(330), timestamp_at(330), 1, 106.0),
    )


def test_tyre_pressure_trend_requires_three_days_of_readings(expect):
    pressures = [(0, 230, 230), (DAY, 228, 230), (2 * DAY, 220, 0)]
    readings = [
        make_row(seconds, tpms_front_left=a, tpms_rear_left=b)
        for seconds, a, b in pressures
    ]
    expected = "car", JANUARY, "tpms_front_left", 3, 3, 226.0, -5.0
    expect("tyre_pressure_trend", {PERIODIC: readings}, expected)
