"""Test that sketch estimates stay within their error bounds of the exact values."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from roadtally.functions.clock import Period
from roadtally.plans.sketches import activity, readings
from roadtally.sources.schemas import REALTIME, SCORE_FEEDS
from tests.rows import LOCAL_OFFSET


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def ignition_on_rows(data_dir: str) -> pd.DataFrame:
    pdf = pd.read_parquet(f"{data_dir}/{REALTIME.name}.parquet").dropna(
        subset="timestamp"
    )
    pdf["day"] = (pdf.timestamp + LOCAL_OFFSET).dt.date
    return pdf[pdf.engine_status_ignition == "ON"]


def test_active_vehicle_counts_within_error_bound(spark, data_dir):
    by_day = (
        ignition_on_rows(data_dir).dropna(subset="vehicle_id").groupby("day").vehicle_id
    )
    daily_ids = by_day.agg(set)
    result = activity.approx_active_vehicles(spark, data_dir).collect()
    assert {row.local_date: row.on_rows for row in result} == by_day.size().to_dict()
    for row in result:
        for days in activity.TRAILING_DAYS:
            active_ids = set().union(
                *daily_ids[row.local_date - timedelta(days - 1) : row.local_date]
            )
            assert row[f"active_{days}d"] == pytest.approx(len(active_ids), rel=0.02)


def test_sensor_percentiles_within_error_bound(spark, data_dir):
    driving_pdf = ignition_on_rows(data_dir).query(
        "gear_position_mode == 'D' and vehicle_speed > 1"
    )
    long_pdf = driving_pdf.melt("day", readings.DRIVING_SENSORS)
    groups = long_pdf[np.isfinite(long_pdf.value)].groupby(["day", "variable"]).value
    result = readings.approx_sensor_percentiles(spark, data_dir).collect()
    assert {row[:2]: row.readings for row in result} == groups.size().to_dict()
    for row in result:
        values = groups.get_group(row[:2]).to_numpy()
        for name, quantile in readings.PERCENTILES.items():
            assert row[name] in values
            assert (values < row[name]).mean() <= quantile + 0.002
            assert (values <= row[name]).mean() >= quantile - 0.002


def test_heavy_hitter_counts_within_error_bound(spark, data_dir):
    result = readings.approx_chatty_vehicles(spark, data_dir).collect()
    for feed in SCORE_FEEDS:
        counts = pd.read_parquet(
            f"{data_dir}/{feed.name}.parquet"
        ).vehicle_id.value_counts()
        total = counts.sum()
        heavy_hitters = {
            row.vehicle_id: row for row in result if row.source == feed.name
        }
        assert set(counts[counts >= total / 100].index) <= set(heavy_hitters)
        for vehicle, row in heavy_hitters.items():
            assert row.total_rows == total and counts[vehicle] >= total / 200
            assert abs(row.estimated_rows - counts[vehicle]) <= math.ceil(total / 2000)


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark, warehouse):
    df = spark.range(600_000).selectExpr(
        "if(id % 100 = 0, '', if(id % 250 = 1, 'mild', string(id))) AS vehicle_id",
        "TIMESTAMP_NTZ '2024-01-20 00:00:00' + make_dt_interval(int(id % 3)) AS timestamp",
        "'ON' AS engine_status_ignition",
    )
    (heavy_hitter,) = readings.estimate_frequent_ids({REALTIME: df}).collect()
    assert (
        heavy_hitter.vehicle_id == ""
        and heavy_hitter.estimated_rows == pytest.approx(6000, abs=300)
    )
    table = warehouse.table(activity.DAILY_ACTIVITY)
    activity.write_activity_sketches(df, table)
    active_count = activity.estimate_active_vehicles(
        table.read(), Period.month(date(2024, 1, 1))
    )
    assert active_count == pytest.approx(591_602, rel=0.03)
