"""Detect device faults that distort scores: counter resets, stuck sensors and clock errors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    pmod,
    struct,
    when,
    year,
)

from roadtally.catalog import query
from roadtally.functions.clock import (
    MAX_PLAUSIBLE_LAG_DAYS,
    READING_GAP_SECONDS,
    arrival_lag_days,
    local_date,
)
from roadtally.functions.filters import ignition_on
from roadtally.functions.numeric import finite, value_range
from roadtally.operators.reshape import melt_finite, union_by_name
from roadtally.operators.sequences import (
    gather_slots,
    max_per_timestamp,
    label_runs,
    summarise_runs,
    with_last_known,
)
from roadtally.sources.extracts import read_feeds, read_table
from roadtally.sources.schemas import ALL_FEEDS, ENGINE, REALTIME, WHOLE, Feed

COUNTERS = ENGINE.columns_of_type(WHOLE)

# A running engine's temperature fluctuates, so this many consecutive equal readings are suspect.
STUCK_SENSORS = ("coolant_temp", "engine_temp")
MIN_STUCK_READINGS = 10

# GPS week numbers roll over at 1024. A receiver that assumes the wrong epoch is off by this much.
GPS_ROLLOVER_DAYS = 1024 * 7


def group_counters_by_day(
    engine: DataFrame, date_col: str = "local_date"
) -> GroupedData:
    """Add each counter's previous value, then group by vehicle and local date (as `date_col`)."""
    readings = max_per_timestamp(engine, **{name: col(name) for name in COUNTERS})
    lagged_df = with_last_known(readings, ["vehicle_id"], COUNTERS)
    return lagged_df.groupBy("vehicle_id", local_date().alias(date_col))


def reset_adjusted_increase(name: str) -> Column:
    """Sum a counter's deltas over `group_counters_by_day`, treating a decrease as a reset to 0."""
    delta = (
        f"if({name} < previous_{name}, {name}, coalesce({name} - previous_{name}, 0))"
    )
    return expr(f"sum({delta})")


def aggregate_counters(engine: DataFrame) -> DataFrame:
    """Compute each counter's reset-adjusted `increase`, `resets` and `plain_range` per vehicle-day.

    Days are in local time. Scoring uses the plain range (max - min), which a reset inflates to
    roughly the counter's pre-reset value.
    """
    counter_stats = (
        struct(
            lit(name).alias("counter"),
            reset_adjusted_increase(name).alias("increase"),
            expr(f"count_if({name} < previous_{name}) AS resets"),
            value_range(name).alias("plain_range"),
        )
        for name in COUNTERS
    )
    return (
        group_counters_by_day(engine)
        .agg(array(*counter_stats).alias("counters"))
        .select("vehicle_id", "local_date", inline("counters"))
        .filter("plain_range IS NOT NULL")
    )


def find_stuck_runs(realtime: DataFrame) -> DataFrame:
    """Find runs of consecutive identical sensor readings while the engine is on."""
    series_keys = ["vehicle_id", "sensor"]

    def unpivot_sensors(df: DataFrame) -> DataFrame:
        return melt_finite(df, ["slot", "vehicle_id", "timestamp"], STUCK_SENSORS)

    ignition_on_df = realtime.filter(ignition_on())
    sensor_exprs = {name: finite(name) for name in STUCK_SENSORS}
    bucketed_df = gather_slots(
        ignition_on_df,
        series_keys,
        sensor_exprs,
        after=READING_GAP_SECONDS,
        into_series=unpivot_sensors,
    )
    readings = max_per_timestamp(
        bucketed_df, gathered_by=series_keys, value=col("value")
    )
    labelled_df = label_runs(
        readings, series_keys, READING_GAP_SECONDS, same="value", gathered=True
    )
    repeated_df = labelled_df.filter("NOT alone")
    aggregations = {"stuck_value": (F.max, col("value")), "readings": (F.sum, lit(1))}
    return summarise_runs(
        repeated_df,
        series_keys,
        aggregations,
        keep=col("readings") >= MIN_STUCK_READINGS,
    )


def find_clock_faults(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the row count and arrival date range per vehicle and clock fault type.

    Affected rows are either scored on a day the vehicle was not driven or not scored at all.
    """
    lag_days = arrival_lag_days()
    fault_type = (
        when(lag_days.between(0, MAX_PLAUSIBLE_LAG_DAYS), None)
        .when(lag_days.isNull(), "undated")
        .when(year(local_date()) == 1970, "reset_to_1970")
        .when(
            pmod(lag_days, lit(GPS_ROLLOVER_DAYS)) <= MAX_PLAUSIBLE_LAG_DAYS,
            "gps_week_rollover",
        )
        .when(lag_days < 0, "ahead")
        .otherwise("far_behind")
    )
    vehicle_row_count = F.sum("row_count").over(Window.partitionBy("vehicle_id"))
    return (
        union_by_name(feeds.values())
        .filter("vehicle_id IS NOT NULL")
        .groupBy("vehicle_id", fault_type.alias("fault"))
        .agg(
            count("*").alias("row_count"),
            F.min("folder_date").alias("first_arrival"),
            F.max("folder_date").alias("last_arrival"),
        )
        .withColumn("share_of_rows", col("row_count") / vehicle_row_count)
        .filter("fault IS NOT NULL")
    )


@query
def counter_reset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each counter's reset-adjusted daily increase with the range used for scoring."""
    return aggregate_counters(read_table(spark, data_dir, ENGINE))


@query
def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when an engine temperature sensor was stuck at one value."""
    return find_stuck_runs(read_table(spark, data_dir, REALTIME))


@query
def clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vehicles whose devices send invalid timestamps, by fault type."""
    return find_clock_faults(read_feeds(spark, data_dir, ALL_FEEDS))
