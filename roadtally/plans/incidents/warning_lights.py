"""Warning light analysis: episodes, follow-up warnings and precursor sensor readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    lag,
    lit,
    row_number,
    stddev_pop,
)

from roadtally.catalog import query
from roadtally.functions.clock import DAY, HOUR, MINUTE, elapsed
from roadtally.functions.filters import has_vehicle_and_timestamp
from roadtally.functions.sensors import plausible
from roadtally.operators.lookback import labels_after, aggregate_lookback
from roadtally.operators.reshape import melt_finite
from roadtally.operators.sessions import sessionise
from roadtally.session import materialise
from roadtally.sources.extracts import read_table, read_tables
from roadtally.sources.schemas import PERIODIC, WARNINGS

# An active warning is reported repeatedly. Its episode ends after this many seconds with no report.
EPISODE_GAP = 10 * MINUTE

FOLLOW_UP_WINDOW = DAY

# Sensors that may predict a warning, and their lookback window in seconds.
PRECURSOR_SENSORS = (
    "battery_voltage",
    "alternator_output",
    "engine_coolant_temp",
    "transmission_oil_temp",
)
PRECURSOR_LOOKBACK = HOUR

_WARNING_KEYS = ["vehicle_id", "type"]


def _deduplicate_warnings(warnings_df: DataFrame) -> DataFrame:
    return warnings_df.select(*_WARNING_KEYS, "timestamp").dropna().distinct()


def find_warning_episodes(warnings_df: DataFrame) -> DataFrame:
    """Return numbered episodes per vehicle and warning type, with hours since the previous one."""
    aggregations = {"reports": (F.sum, lit(1))}
    episodes_df = sessionise(
        _deduplicate_warnings(warnings_df), _WARNING_KEYS, EPISODE_GAP, aggregations
    )
    # Episodes with the same key are over ten minutes apart, which bounds the window partition size.
    episode_window = Window.partitionBy(*_WARNING_KEYS).orderBy("start_time")
    return (
        episodes_df.withColumn(
            "episode_number", row_number().over(episode_window).cast("long")
        )
        .withColumn("previous_end", lag("end_time").over(episode_window))
        .withColumn("hours_since_previous", elapsed("previous_end", "start_time", HOUR))
        .drop("previous_end")
    )


def count_follow_ups(
    warnings_df: DataFrame, window_seconds: int = FOLLOW_UP_WINDOW
) -> DataFrame:
    """Count reports of each warning type followed by each other type within `window_seconds`."""
    reports_df = materialise(_deduplicate_warnings(warnings_df))
    first_reports_df = reports_df.withColumnRenamed("type", "first_type")
    next_reports_df = reports_df.withColumnRenamed("type", "next_type")
    return (
        labels_after(
            first_reports_df,
            next_reports_df,
            ["vehicle_id"],
            "next_type",
            window_seconds,
        )
        .filter("first_type != next_type")
        .groupBy("first_type", "next_type")
        .agg(
            count("*").alias("followed_reports"),
            count_distinct("vehicle_id").alias("vehicles"),
        )
        .join(
            first_reports_df.groupBy("first_type").agg(
                count("*").alias("first_reports")
            ),
            "first_type",
        )
        .withColumn("share", col("followed_reports") / col("first_reports"))
    )


def compare_pre_warning_levels(
    warnings_df: DataFrame, periodic_df: DataFrame
) -> DataFrame:
    """Compare each sensor's mean in the hour before onset with the fleet mean, per warning type.

    Episodes are weighted equally. `deviations` is the z-score relative to the fleet's readings.
    """
    onsets_df = materialise(
        find_warning_episodes(warnings_df).selectExpr(
            *_WARNING_KEYS, "start_time AS timestamp"
        )
    )
    readings_df = periodic_df.filter(has_vehicle_and_timestamp()).withColumns(
        {sensor: plausible(sensor) for sensor in PRECURSOR_SENSORS}
    )
    aggregations = {}
    for sensor in PRECURSOR_SENSORS:
        aggregations[f"sum_{sensor}"] = (F.sum, col(sensor))
        aggregations[f"count_{sensor}"] = (
            F.sum,
            expr(f"if({sensor} IS NULL, NULL, 1)"),
        )
    pre_warning_means_df = (
        aggregate_lookback(
            onsets_df, readings_df, ["vehicle_id"], PRECURSOR_LOOKBACK, aggregations
        )
        .withColumns(
            {
                sensor: expr(f"sum_{sensor} / count_{sensor}")
                for sensor in PRECURSOR_SENSORS
            }
        )
        .join(onsets_df, ["vehicle_id", "timestamp"])
    )
    # Safe to broadcast: one row per sensor.
    fleet_stats_df = broadcast(
        melt_finite(readings_df, [], PRECURSOR_SENSORS)
        .groupBy("sensor")
        .agg(avg("value").alias("fleet_level"), stddev_pop("value").alias("spread"))
    )
    return (
        melt_finite(pre_warning_means_df, ["type"], PRECURSOR_SENSORS)
        .groupBy("type", "sensor")
        .agg(count("*").alias("episodes"), avg("value").alias("level_before"))
        .join(fleet_stats_df, "sensor")
        .withColumn(
            "deviations", expr("try_divide(level_before - fleet_level, spread)")
        )
        .select(
            "type", "sensor", "episodes", "level_before", "fleet_level", "deviations"
        )
    )


@query
def warning_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise repeated warning reports into episodes and compute the time between episodes."""
    return find_warning_episodes(read_table(spark, data_dir, WARNINGS))


@query
def warning_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often one warning type follows another in the same vehicle within a day."""
    return count_follow_ups(read_table(spark, data_dir, WARNINGS))


@query
def sensors_before_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sensor deviations from the fleet mean in the hour before each warning type."""
    return compare_pre_warning_levels(*read_tables(spark, data_dir, WARNINGS, PERIODIC))
