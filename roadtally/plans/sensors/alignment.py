"""Align and resample sensor time series to common timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence, when

from roadtally.catalog import query
from roadtally.functions.clock import (
    MINUTE,
    PERIODIC_GAP_SECONDS,
    elapsed,
    time_bucket_start,
    time_bucket,
)
from roadtally.functions.filters import has_vehicle_and_timestamp
from roadtally.functions.numeric import finite
from roadtally.operators.asof import asof_join_backward
from roadtally.operators.reshape import melt_finite
from roadtally.operators.sequences import max_per_timestamp, with_previous
from roadtally.sources.extracts import read_table, read_tables
from roadtally.sources.schemas import PERIODIC, REALTIME
from roadtally.sources.warehouse import Warehouse

# Periodic sensors joined to realtime readings, and the as-of join tolerance in seconds.
ALIGNED_SENSORS = ("battery_voltage", "temperature_ambient", "fuel_level")
MAX_SENSOR_AGE = 5 * MINUTE

RESAMPLED_SENSORS = ("engine_coolant_temp", "battery_voltage")


def align_readings(realtime_df: DataFrame, periodic_df: DataFrame) -> DataFrame:
    """As-of left join realtime rows to the vehicle's latest periodic row within the tolerance."""
    readings_df = realtime_df.select(
        "vehicle_id", "timestamp", "vehicle_speed", "engine_rpm"
    )
    sensors_df = (
        periodic_df.filter(has_vehicle_and_timestamp())
        .groupBy("vehicle_id", "timestamp")
        .agg(*(F.max(finite(name)).alias(name) for name in ALIGNED_SENSORS))
    )
    return asof_join_backward(
        readings_df, sensors_df, ["vehicle_id"], MAX_SENSOR_AGE
    ).selectExpr(
        *readings_df.columns,
        "match.timestamp AS periodic_time",
        *(f"match.{name}" for name in ALIGNED_SENSORS),
    )


def resample_to_minutes(periodic_df: DataFrame) -> DataFrame:
    """Resample each sensor to whole minutes, interpolating linearly except across long gaps."""
    deduped_df = max_per_timestamp(
        periodic_df, **{name: finite(name) for name in RESAMPLED_SENSORS}
    )
    series_df = melt_finite(deduped_df, ["vehicle_id", "timestamp"], RESAMPLED_SENSORS)
    # Each reading generates the whole minutes in the interval (previous_timestamp, timestamp].
    interval_start = "coalesce(previous_timestamp, timestamp - INTERVAL 1 MICROSECOND)"
    first_minute = time_bucket(MINUTE, interval_start) + 1
    last_minute = time_bucket(MINUTE)
    gap = elapsed("previous_timestamp", "timestamp")
    fraction = elapsed("previous_timestamp", "minute_time") / gap
    interpolated = (
        col("previous_value") + (col("value") - col("previous_value")) * fraction
    )
    value = when(col("minute_time") == col("timestamp"), col("value")).otherwise(
        interpolated
    )
    return (
        with_previous(
            series_df, ["vehicle_id", "sensor"], PERIODIC_GAP_SECONDS, ["value"]
        )
        .filter(first_minute <= last_minute)
        .withColumn("minute", explode(sequence(first_minute, last_minute)))
        .withColumn("minute_time", time_bucket_start(MINUTE, col("minute")))
        .select("vehicle_id", "sensor", "minute_time", value.alias("sensor_value"))
    )


@query
def realtime_with_periodic(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store every realtime reading with its vehicle's most recent periodic sensor values."""
    aligned_df = align_readings(*read_tables(spark, data_dir, REALTIME, PERIODIC))
    warehouse = warehouse or Warehouse.temporary(spark)
    return warehouse.save("aligned_readings", aligned_df)


@query
def minute_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the coolant and battery readings to one-minute intervals."""
    return resample_to_minutes(read_table(spark, data_dir, PERIODIC))
