"""Monthly driving habits, built from daily aggregates.

A vehicle's *day-trip* spans its first to its last ignition-on row of a local day. Aggregating by
day and then by month gives the trip count and mean duration without joining trips back to
readings, and keeps streaming state small.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    row_number,
    trunc,
    when,
)

from roadtally.catalog import query
from roadtally.functions.clock import is_night, local_date, whole_seconds_between
from roadtally.functions.filters import (
    ignition_on,
    has_vehicle_and_timestamp,
    is_moving,
)
from roadtally.functions.numeric import integer_mean, round_quotient
from roadtally.operators.reshape import union_by_name
from roadtally.sources.extracts import read_table
from roadtally.sources.schemas import (
    ACCELERATIONS,
    ENGINE,
    HABIT_COLUMNS,
    REALTIME,
    Feed,
)

VEHICLE_DAY = ["vehicle_id", "local_date"]


def _select_with_vehicle_day(df: DataFrame, *cols: Column | str) -> DataFrame:
    return df.select("vehicle_id", local_date().alias("local_date"), *cols)


def _ignition_on_rows(engine_df: DataFrame) -> DataFrame:
    return _select_with_vehicle_day(
        engine_df.filter(ignition_on() & col("timestamp").isNotNull()),
        "timestamp",
        "line_departure_warning_cont",
        "total_distance",
    )


def _trip_aggregates() -> list[Column]:
    return [
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
        count("timestamp").alias("on_rows"),
        count_if(is_night()).alias("night_rows"),
    ]


def find_day_trips(engine_df: DataFrame) -> DataFrame:
    """Return one row per day-trip with `start_time`, `end_time`, `on_rows` and `night_rows`."""
    return _ignition_on_rows(engine_df).groupBy(*VEHICLE_DAY).agg(*_trip_aggregates())


def number_day_trips(engine_df: DataFrame) -> DataFrame:
    """Return day-trips with their duration, numbered from 1 per vehicle and month."""
    month_window = Window.partitionBy(
        "vehicle_id", trunc("local_date", "month")
    ).orderBy("start_time")
    return find_day_trips(engine_df).select(
        *VEHICLE_DAY,
        row_number().over(month_window).cast("long").alias("trip_id"),
        "start_time",
        "end_time",
        whole_seconds_between("start_time", "end_time").alias("trip_seconds"),
        "on_rows",
        "night_rows",
    )


def aggregate_daily_totals(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compute the habit inputs per vehicle and day in a single batch or streaming aggregation."""
    accelerations_df = feeds[ACCELERATIONS].filter(has_vehicle_and_timestamp())
    moving_df = feeds[REALTIME].filter(has_vehicle_and_timestamp() & is_moving())
    readings_df = union_by_name(
        [
            _ignition_on_rows(feeds[ENGINE]),
            _select_with_vehicle_day(accelerations_df, lit(1).alias("acceleration")),
            _select_with_vehicle_day(moving_df, "vehicle_speed"),
        ]
    )
    return readings_df.groupBy(*VEHICLE_DAY).agg(
        *_trip_aggregates(),
        F.min("line_departure_warning_cont").alias("lane_counter_low"),
        F.max("line_departure_warning_cont").alias("lane_counter_high"),
        F.min("total_distance").alias("odometer_low"),
        F.max("total_distance").alias("odometer_high"),
        count("acceleration").alias("accelerations"),
        F.sum("vehicle_speed").alias("speed_sum"),
        count("vehicle_speed").alias("speed_readings"),
    )


def aggregate_monthly_habits(daily_df: DataFrame) -> DataFrame:
    """Compute the six habit metrics for each vehicle-month with a trip, filling nulls with 0.

    Rows with a null vehicle id are grouped as one vehicle but not counted as trips, so that group
    has only the lane departure and night driving metrics.
    """
    has_id = col("vehicle_id").isNotNull()
    trip_seconds = when(has_id, whole_seconds_between("start_time", "end_time"))
    return (
        daily_df.withColumn("trip_seconds", trip_seconds)
        .groupBy("vehicle_id", trunc("local_date", "month").alias("analysis_month"))
        .agg(
            F.sum("on_rows").alias("on_rows"),
            F.sum("accelerations").alias("acceleration_events"),
            expr(
                "max(lane_counter_high) - min(lane_counter_low) AS lane_departure_events"
            ),
            round_quotient(F.sum("night_rows"), F.sum("on_rows"), 3).alias(
                "night_drive_ratio"
            ),
            round_quotient(F.sum("speed_sum"), F.sum("speed_readings"), 2).alias(
                "avg_speed"
            ),
            integer_mean("trip_seconds").alias("mean_seconds"),
            count("trip_seconds").alias("trips"),
            expr("max(odometer_high) - min(odometer_low) AS distance"),
        )
        .filter("on_rows > 0")
        .withColumns(
            {
                # A tenth of a minute is 6 seconds, so adding 3 gives exact half-up rounding.
                "avg_drive_duration_minutes": expr("((mean_seconds + 3) div 6) / 10D"),
                "avg_distance": expr("double(distance div nullif(trips, 0))"),
            }
        )
        .select("vehicle_id", "analysis_month", *HABIT_COLUMNS)
        .fillna(0)
    )


def build_habits(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Build the habit table rows for all months in the feeds."""
    return aggregate_monthly_habits(aggregate_daily_totals(feeds))


@query
def day_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the numbered day-trips used to compute the monthly habits."""
    return number_day_trips(read_table(spark, data_dir, ENGINE))
