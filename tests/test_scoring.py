"""Test scores and driving habits on small datasets with hand-computed expected values."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from roadtally.functions.clock import Period
from roadtally.plans.scoring.deductions import apply_rules
from roadtally.plans.scoring.features import VEHICLE_DAY, build_features
from roadtally.plans.scoring.habits import build_habits
from roadtally.plans.scoring.scores import COMPONENT_NAMES, COMPONENTS, score_features
from roadtally.sources.extracts import read_feeds, read_table
from roadtally.sources.schemas import (
    ACCELERATIONS,
    ENGINE,
    PERIODIC,
    REALTIME,
    SCORE_FEEDS,
)
from tests.comparison import physical_plan
from tests.rows import NAN, create_feed_dfs, telemetry_row, utc

NOON = utc("2024-01-20 12:00")


def engine_row(vehicle_id, timestamp=NOON, ignition="ON", **counters):
    return telemetry_row(
        vehicle_id, timestamp, engine_status_ignition=ignition, **counters
    )


def driving_row(vehicle_id, speed=50.0, gear="D", **values):
    return engine_row(
        vehicle_id, vehicle_speed=speed, gear_position_mode=gear, **values
    )


@pytest.fixture(scope="module")
def scores(spark):
    wear_counters = {
        "dct_count": 2,
        "transmission_gear_change_count": 200,
        "abs_activation_count": 6,
        "suspension_shock_count": 75,
        "adas_sensor_fault_count": 3,
        "aeb_activation_count": 20,
    }
    sensor_readings = {
        "engine_coolant_temp": 95.0,
        "transmission_oil_temp": 80.0,
        "battery_voltage": 12.5,
        "temperature_ambient": -5.0,
    }
    rows = {
        ENGINE: [
            *(
                engine_row(vehicle_id)
                for vehicle_id in ("bare", "garbled", "idle", None)
            ),
            engine_row("worn", **dict.fromkeys(wear_counters, 0)),
            *[engine_row("worn", **wear_counters)] * 6,
            engine_row("reset", ignition="OFF", dct_count=90),
            engine_row("reset", ignition="on", dct_count=2),
        ],
        REALTIME: [
            driving_row("worn", engine_rpm=3400, brake_pressure=40.0),
            driving_row("worn", engine_rpm=3401),
            *(
                driving_row("idle", speed, engine_rpm=9000)
                for speed in (1.0, NAN, None)
            ),
            driving_row("idle", gear="R", engine_rpm=9000),
            *(
                driving_row(vehicle_id, engine_rpm=9000)
                for vehicle_id in ("no engine rows", None)
            ),
        ],
        PERIODIC: [
            *(
                telemetry_row(vehicle_id, NOON, **sensor_readings)
                for vehicle_id in ("worn", "garbled", None)
            ),
            telemetry_row("garbled", NOON, **dict.fromkeys(sensor_readings, NAN)),
        ],
        ACCELERATIONS: [telemetry_row("worn", NOON)] * 5,
    }
    scores_df = score_features(build_features(create_feed_dfs(spark, rows)))
    return {row.vehicle_id: row for row in scores_df.collect()}


def test_all_deduction_rules_are_applied(scores):
    worn_row = scores["worn"]
    assert worn_row.engine_rpm_avg == 3400
    assert [worn_row[name] for name in COMPONENT_NAMES] == [
        74.0,
        90.0,
        88.33,
        40.0,
        88.0,
        85.5,
    ]
    assert worn_row.final_score == 77.15


def test_missing_temperature_defaults_to_zero_and_nan_to_ideal(scores):
    assert (scores["bare"].engine_coolant_temp_avg, scores["bare"].final_score) == (
        0.0,
        78.5,
    )
    assert (
        scores["garbled"].engine_coolant_temp_avg,
        scores["garbled"].final_score,
    ) == (85, 100)


def test_non_driving_readings_are_excluded(scores):
    assert scores["idle"].engine_rpm_avg == 0


def test_only_vehicles_with_engine_rows_are_scored(scores):
    assert "no engine rows" not in scores


def test_null_vehicle_ids_do_not_join(scores):
    assert scores[None][2:] == scores["bare"][2:]


def test_counts_are_max_minus_min_regardless_of_ignition(scores):
    assert (scores["reset"].dtc_count, scores["reset"].engine_start_count) == (88, 0)


def test_component_weights_sum_to_one():
    assert sum(component.weight for component in COMPONENTS) == pytest.approx(1)


def test_build_habits_aggregates_by_month(spark):
    def make_january_rows(vehicle_id):
        return [
            engine_row(vehicle_id, utc("2024-01-02 05:59:59.9"), total_distance=100),
            engine_row(
                vehicle_id, utc("2024-01-02 06:00:00.1"), line_departure_warning_cont=4
            ),
            engine_row(
                vehicle_id, utc("2024-01-31 19:59:42"), line_departure_warning_cont=9
            ),
            engine_row(vehicle_id, utc("2024-01-31 19:59:59")),
            engine_row(vehicle_id, utc("2024-01-31 19:59:59")),
            engine_row(vehicle_id, utc("2024-01-31 20:00:00"), total_distance=201),
            engine_row(
                vehicle_id, utc("2024-01-31 23:00:00"), "OFF", total_distance=999
            ),
        ]

    rows = {
        ENGINE: [
            *make_january_rows("car"),
            *make_january_rows(None),
            engine_row("car", utc("2024-02-01 00:00")),
            engine_row("parked", ignition="OFF"),
        ],
        REALTIME: [
            driving_row(vehicle_id, speed, "R")
            for vehicle_id in ("car", None)
            for speed in (1, 10, 10.25)
        ],
        ACCELERATIONS: [
            telemetry_row(vehicle_id, NOON)
            for vehicle_id in ("car", "car", "parked", None)
        ],
    }
    # The two trips last 1 and 18 seconds: 9 on average, which is 0.15 minutes and rounds up.
    assert set(build_habits(create_feed_dfs(spark, rows)).collect()) == {
        ("car", date(2024, 1, 1), 2, 5, 0.333, 0.2, 10.12, 50.0),
        ("car", date(2024, 2, 1), 0, 0, 1.0, 0.0, 0.0, 0.0),
        (None, date(2024, 1, 1), 0, 5, 0.333, 0.0, 0.0, 0.0),
    }


def test_deductions_reconcile_with_final_score(spark, sample_dir):
    feeds = read_feeds(spark, sample_dir, SCORE_FEEDS)
    deductions_df = (
        apply_rules(feeds).groupBy(*VEHICLE_DAY).agg(F.sum("points_lost").alias("lost"))
    )
    joined_df = deductions_df.join(score_features(build_features(feeds)), VEHICLE_DAY)
    assert joined_df.selectExpr("max(abs(100 - lost - final_score))").first()[0] <= 0.01


def test_daily_scoring_shuffles_each_feed_once_and_stays_under_jit_limit(
    strained, sample_dir
):
    day_filter = Period.day(date(2024, 1, 20)).holds_timestamp()
    feeds = {
        feed: read_table(strained, sample_dir, feed).filter(day_filter)
        for feed in SCORE_FEEDS
    }
    scores_df = score_features(build_features(feeds))
    plan = physical_plan(scores_df)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == len(SCORE_FEEDS)
    assert plan.count("GreaterThanOrEqual(timestamp,2024-01-19T15:00)") == len(
        SCORE_FEEDS
    )
    assert "Python" not in plan and "wheel_speed" not in plan
    scores_df.collect()
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", physical_plan(scores_df, "codegen")
    )
    assert max(map(int, method_sizes)) < 8000
