"""Completeness checks on the nightly job's input: late rows, missing feeds and reporting gaps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lead, lit, when

from roadtally.catalog import query
from roadtally.functions.clock import (
    DAY,
    HOUR,
    MAX_PLAUSIBLE_LAG_DAYS,
    arrival_lag_days,
    elapsed,
    interval,
    local_date,
)
from roadtally.functions.filters import has_vehicle_and_timestamp, is_driving
from roadtally.operators.reshape import union_by_name, union_feeds
from roadtally.operators.sequences import cumulative_window
from roadtally.operators.sessions import aggregate_slot_spans
from roadtally.session import materialise
from roadtally.sources.extracts import read_feeds
from roadtally.sources.schemas import (
    ACCELERATIONS,
    ALL_FEEDS,
    ENGINE,
    PERIODIC,
    REALTIME,
    SCORE_FEEDS,
    Feed,
)

# A vehicle has a reporting gap if it sends no rows for more than this many seconds.
REPORTING_GAP_THRESHOLD = 3 * DAY

_ROW_COUNTS = {
    ENGINE: "engine_rows",
    REALTIME: "realtime_rows",
    PERIODIC: "periodic_rows",
    ACCELERATIONS: "acceleration_rows",
}


def summarise_arrival_lags(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count on-time, late, early and undated rows per feed and folder, with lag statistics.

    The median is computed from a lag histogram to avoid shuffling a folder's rows to one partition.
    """
    lag = arrival_lag_days().alias("lag")
    lags_df = union_feeds(feeds, lambda df: df.select("folder_date", lag))
    folder_window = Window.partitionBy("source", "folder_date")
    late_count = F.sum(expr("if(lag > 0, count, 0)"))
    reaches_median = 2 * late_count.over(
        cumulative_window(folder_window.orderBy("lag"))
    ) >= late_count.over(folder_window)
    return (
        lags_df.groupBy("source", "folder_date", "lag")
        .count()
        .withColumn("covers_half", reaches_median)
        .groupBy("source", "folder_date")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(lag = 0, count, 0)) AS on_time_rows"),
            expr("sum(if(lag > 0, count, 0)) AS late_rows"),
            expr("sum(if(lag < 0, count, 0)) AS early_rows"),
            expr("sum(if(lag IS NULL, count, 0)) AS undated_rows"),
            expr(
                "min(if(lag > 0 AND covers_half, bigint(lag), NULL)) AS median_late_days"
            ),
            expr("max(if(lag > 0, bigint(lag), NULL)) AS max_late_days"),
        )
    )


def summarise_coverage(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the row count of each scoring feed and the resulting status per vehicle-day.

    The status is 'unscored' if there are no engine rows. It is 'defaulted' if driving or periodic
    readings are missing, meaning the score is partly based on default values.
    """

    def select_count_flags(feed: Feed) -> DataFrame:
        flag_cols = {_ROW_COUNTS[feed]: lit(True)}
        if feed == REALTIME:
            flag_cols["driving_rows"] = is_driving()
        flagged_df = (
            feeds[feed].filter(has_vehicle_and_timestamp()).withColumns(flag_cols)
        )
        return flagged_df.select(
            "vehicle_id", local_date().alias("local_date"), *flag_cols
        )

    count_cols = [
        "engine_rows",
        "realtime_rows",
        "driving_rows",
        "periodic_rows",
        "acceleration_rows",
    ]
    status = (
        when(expr("engine_rows = 0"), "unscored")
        .when(expr("driving_rows = 0 OR periodic_rows = 0"), "defaulted")
        .otherwise("complete")
    )
    return (
        union_by_name(select_count_flags(feed) for feed in _ROW_COUNTS)
        .groupBy("vehicle_id", "local_date")
        .agg(*(count_if(name).alias(name) for name in count_cols))
        .withColumn("status", status)
    )


def find_reporting_gaps(
    feeds: Mapping[Feed, DataFrame], threshold_seconds: int = REPORTING_GAP_THRESHOLD
) -> DataFrame:
    """Find periods longer than `threshold_seconds` in which a vehicle sent no rows to any feed.

    A gap with a null `gap_end` is still open and is measured up to the fleet's latest timestamp.
    """
    is_valid = has_vehicle_and_timestamp() & arrival_lag_days().between(
        0, MAX_PLAUSIBLE_LAG_DAYS
    )
    valid_df = union_by_name(feeds.values()).filter(is_valid)
    # Slots are as wide as the threshold, so no gap fits inside one and only endpoints are compared.
    spans_df = materialise(
        aggregate_slot_spans(valid_df, ["vehicle_id"], threshold_seconds, {})
    )
    latest_timestamp = spans_df.agg(F.max("end_time")).scalar()
    next_start = lead("start_time").over(
        Window.partitionBy("vehicle_id").orderBy("start_time")
    )
    return (
        spans_df.withColumn("gap_end", next_start)
        .selectExpr("vehicle_id", "end_time AS gap_start", "gap_end")
        .withColumn("until", coalesce("gap_end", latest_timestamp))
        .filter(col("until") - col("gap_start") > interval(threshold_seconds))
        .withColumn("gap_hours", elapsed("gap_start", "until", HOUR))
        .drop("until")
    )


@query
def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows whose arrival date differs from their event date, per feed and folder."""
    return summarise_arrival_lags(read_feeds(spark, data_dir, ALL_FEEDS))


@query
def score_input_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which vehicle-days are unscored or scored on defaults because a feed is missing."""
    return summarise_coverage(read_feeds(spark, data_dir, SCORE_FEEDS))


@query
def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each vehicle's reporting gaps longer than three days, including open gaps."""
    return find_reporting_gaps(
        read_feeds(spark, data_dir, (REALTIME, PERIODIC, ENGINE))
    )
