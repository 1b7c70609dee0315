"""Tests for shuffles and dirty data in reports that partition realtime readings by time slot."""

from __future__ import annotations

import re
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from roadtally.catalog import all_queries, equivalent_sql
from roadtally.operators import sequences
from roadtally.operators.reshape import melt_finite
from roadtally.operators.sequences import SLOT_SECONDS_CONF
from roadtally.operators.skew import SKEW_THRESHOLD_CONF
from roadtally.plans.sensors import wear
from roadtally.sources.schemas import REALTIME
from tests.comparison import assert_matches_sql, physical_plan
from tests.rows import INF, NAN, telemetry_row, write_data_dir
from tests.settings import session_settings

REPORTS = ["stuck_sensor_runs", "overheat_episodes", "driving_time_daily"]

LAYOUTS = {
    "wide slots": {},
    "slots narrower than the gap": {SLOT_SECONDS_CONF: "50"},
    "some slots crowded": {SLOT_SECONDS_CONF: "420", SKEW_THRESHOLD_CONF: "20"},
    "all slots crowded": {SKEW_THRESHOLD_CONF: "1"},
}


def generate_dirty_readings() -> list[dict]:
    """Generate time series spanning the Unix epoch, with duplicates, conflicts and nulls."""
    rng, rows = Random(5), []
    defaults = {"engine_status_ignition": "ON", "vehicle_speed": 30.0}
    variants = {
        "vehicle_id": [None],
        "timestamp": [None],
        "engine_status_ignition": [None, "OFF", "on"],
        "vehicle_speed": [None, NAN, INF, 1.0],
        "coolant_temp": [None, NAN, INF, -INF, -40.0, 99.5, 107.0],
        "engine_temp": [None, NAN, INF, -40.0, 97.0],
    }
    for vehicle_id in ("car", "CAR", "", None):
        timestamp = datetime(1969, 12, 31, 22)
        temps = {"coolant_temp": 90.0, "engine_temp": 95.0}
        for _ in range(600):
            timestamp += timedelta(
                seconds=rng.choice([30] * 40 + [1e-6, 120, 120.000001, 900])
            )
            if rng.random() < 0.15:
                temps[rng.choice(list(temps))] = rng.choice([0.0, 99.5, 100.0, 105.0])
            for _ in range(rng.choice([1, 1, 2, 3])):
                row = telemetry_row(vehicle_id, timestamp, **defaults, **temps)
                for column in rng.sample(list(variants), rng.choice([0, 0, 1, 2])):
                    row[column] = rng.choice(variants[column])
                rows.append(row)
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def untidy_dir(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("untidy"), {REALTIME: generate_dirty_readings()}
    )


def shuffle_keys(df: DataFrame) -> list[list[str]]:
    """Return the hash partitioning columns of each shuffle, in order from the scan onward."""
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*)\)", physical_plan(df, "simple")
    )
    return [re.findall(r"(\w+)#", keys) for keys in reversed(shuffles)]


def rows_per_task(df: DataFrame) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def create_fleet_df(spark, vehicle: str, second: str) -> DataFrame:
    return spark.range(0, 60_000, 1, 8).selectExpr(
        f"string({vehicle}) AS vehicle_id",
        f"timestampadd(SECOND, {second}, TIMESTAMP_NTZ '2024-01-20 00:00:00') AS timestamp",
        "id",
    )


@pytest.mark.parametrize("name", REPORTS)
def test_readings_are_shuffled_once_by_vehicle_and_slot(spark, untidy_dir, name):
    first_shuffle, *later_shuffles = shuffle_keys(
        all_queries()[name](spark, untidy_dir)
    )
    assert first_shuffle == ["slot", "vehicle_id"]
    assert not any({"slot", "timestamp"} & set(keys) for keys in later_shuffles)


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("name", REPORTS)
def test_reports_match_sql_on_dirty_data_for_any_slot_layout(
    spark, untidy_dir, name, layout
):
    with session_settings(spark, LAYOUTS[layout]):
        result_df = all_queries()[name](spark, untidy_dir)
        assert assert_matches_sql(result_df, equivalent_sql(name), untidy_dir) > 0


def test_overheat_episodes_shuffles_only_high_temperature_values(
    spark, untidy_dir, monkeypatch
):
    shuffled_dfs = []

    def gather_slots_spy(*args, **kwargs) -> DataFrame:
        shuffled_dfs.append(sequences.gather_slots(*args, **kwargs))
        return shuffled_dfs[-1]

    monkeypatch.setattr(wear, "gather_slots", gather_slots_spy)
    wear.overheat_episodes(spark, untidy_dir)
    assert {row.temp for row in shuffled_dfs[0].collect()} == {
        None,
        100.0,
        105.0,
        107.0,
    }


@pytest.mark.parametrize("partitions", [3, 10])
def test_slot_partitions_are_not_coalesced(spark, partitions):
    df = create_fleet_df(spark, vehicle="id % 100", second="id")
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        partitioned_df = sequences.gather_slots(
            df, ["vehicle_id"], {"value": col("id")}
        )
        assert max(rows_per_task(partitioned_df)) < df.count() / partitions


def test_skewed_slot_is_deduplicated_before_repartitioning(spark):
    df = create_fleet_df(spark, vehicle="id % 5", second="if(id % 5 = 0, 0, id)")
    with session_settings(spark, {SKEW_THRESHOLD_CONF: "5000"}):
        partitioned_df = sequences.gather_slots(
            df, ["vehicle_id"], {"value": col("id")}
        )
    assert partitioned_df.filter("vehicle_id = '0'").select("value").collect() == [
        (59_995,)
    ]
    assert partitioned_df.count() == 48_001


def test_skewed_slot_is_partitioned_by_series(spark):
    df = create_fleet_df(spark, vehicle="0", second="id % 3000")
    sensors = {f"sensor_{i}": col("id") for i in range(8)}

    def unpivot_sensors(readings_df: DataFrame) -> DataFrame:
        return melt_finite(
            readings_df, ["slot", "vehicle_id", "timestamp"], list(sensors)
        )

    with session_settings(spark, {SKEW_THRESHOLD_CONF: "1000"}):
        series_keys = ["vehicle_id", "sensor"]
        row_counts = rows_per_task(
            sequences.gather_slots(
                df, series_keys, sensors, into_series=unpivot_sensors
            )
        )
    assert len(row_counts) > 1 and sum(row_counts) == 3000 * len(sensors)
