"""Detect duplicate readings and vehicle IDs shared by multiple vehicles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    min_by,
    row_number,
    struct,
    when,
)

from roadtally.catalog import query
from roadtally.functions.clock import MINUTE, time_bucket_start, time_bucket
from roadtally.functions.filters import has_vehicle_and_timestamp
from roadtally.functions.geo import has_gps_fix
from roadtally.functions.numeric import value_range
from roadtally.operators.skew import split_skewed_groups
from roadtally.sources.extracts import read_table
from roadtally.sources.schemas import PERIODIC, REAL, REALTIME
from roadtally.sources.warehouse import Warehouse

# A single vehicle cannot travel more than this many degrees (about 25 km) in one time bucket.
SHARED_ID_SLOT_SECONDS = 5 * MINUTE
SHARED_ID_SPREAD_DEGREES = 0.25

_TIMESTAMP_VEHICLE = ["timestamp", "vehicle_id"]


def deduplicate(df: DataFrame) -> DataFrame:
    """Return one row per distinct reading, with its earliest `folder_date` and `copies` count.

    A reading is `conflicting` if the vehicle sent a different one with the same timestamp. Values
    are taken from the first occurrence, preserving signed zeros.

    Most (timestamp, vehicle) keys have one or two rows, so a single shuffle on that key finds both
    duplicates and conflicts. Skewed keys, e.g. from a device stuck in a resend loop, are
    pre-aggregated before the shuffle so their raw rows never land in a single partition.
    """
    regular_df, skewed_df = split_skewed_groups(df, _TIMESTAMP_VEHICLE)
    readings = _deduplicate_by_window(regular_df)
    if skewed_df is not None:
        readings = readings.unionByName(_deduplicate_by_aggregation(skewed_df))
    is_conflicting = has_vehicle_and_timestamp() & (
        col("rows_at_instant") > col("copies")
    )
    return readings.select(*df.columns, "copies", is_conflicting.alias("conflicting"))


def _deduplicate_by_window(df: DataFrame) -> DataFrame:
    value_cols = df.drop(*_TIMESTAMP_VEHICLE, "folder_date").columns
    dedup_window = Window.partitionBy(*_TIMESTAMP_VEHICLE, *value_cols).orderBy(
        "folder_date", _negative_zero_mask(df)
    )
    full_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.repartition(*_TIMESTAMP_VEHICLE)
        .withColumns(
            {
                "copy": row_number().over(dedup_window),
                "copies": count("*").over(full_window),
            }
        )
        .filter("copy = 1")
        .withColumn(
            "rows_at_instant",
            F.sum("copies").over(Window.partitionBy(*_TIMESTAMP_VEHICLE)),
        )
        .drop("copy")
    )


def _deduplicate_by_aggregation(df: DataFrame) -> DataFrame:
    # Safe to broadcast: one row per key, and `split_skewed_groups` bounds the number of keys.
    key_counts = broadcast(
        df.groupBy(*_TIMESTAMP_VEHICLE).agg(count("*").alias("rows_at_instant"))
    )
    # Grouping normalises -0 to 0, so carry the original values in a struct alongside the keys.
    first_record = min_by(
        struct(*df.columns), struct("folder_date", _negative_zero_mask(df))
    )
    return (
        df.groupBy(*df.drop("folder_date").columns)
        .agg(first_record.alias("first_copy"), count("*").alias("copies"))
        .select("first_copy.*", "copies")
        .join(key_counts, _TIMESTAMP_VEHICLE, "left")
    )


def _negative_zero_mask(df: DataFrame) -> Column:
    """Return a bitmask of the columns holding -0, the only way duplicates can differ in value."""
    float_cols = [field.name for field in df.schema if field.dataType == REAL]
    bit_exprs = (
        f"if({name} = 0 AND pow({name}, -1) < 0, {2**i}, 0)"
        for i, name in enumerate(float_cols)
    )
    return expr(" + ".join(["0L", *bit_exprs]))


def find_shared_ids(periodic: DataFrame) -> DataFrame:
    """Find IDs that report distant locations within one time bucket, and count the occurrences."""
    spread = greatest(
        value_range("location_latitude"), value_range("location_longitude")
    )
    conflict_time = when(
        col("spread") > SHARED_ID_SPREAD_DEGREES,
        time_bucket_start(SHARED_ID_SLOT_SECONDS, col("slot")),
    )
    return (
        periodic.filter(has_vehicle_and_timestamp() & has_gps_fix())
        .groupBy("vehicle_id", time_bucket(SHARED_ID_SLOT_SECONDS).alias("slot"))
        .agg(spread.alias("spread"))
        .withColumn("split_at", conflict_time)
        .groupBy("vehicle_id")
        .agg(
            count("*").alias("slots"),
            count("split_at").alias("split_slots"),
            (count("split_at") / count("*")).alias("split_share"),
            F.min("split_at").alias("first_split"),
            F.max("split_at").alias("last_split"),
        )
        .filter("split_slots > 0")
    )


@query
def realtime_deduplicate(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Deduplicate the realtime feed, flag conflicting readings and save the result."""
    deduplicated_df = deduplicate(read_table(spark, data_dir, REALTIME))
    warehouse = warehouse or Warehouse.temporary(spark)
    return warehouse.save(REALTIME.name, deduplicated_df)


@query
def shared_id_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs shared by multiple vehicles, which makes their scores unreliable."""
    return find_shared_ids(read_table(spark, data_dir, PERIODIC))
