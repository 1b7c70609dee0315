"""Trip detection from ignition events, and driving statistics per day-trip."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, least, lit, when

from roadtally.catalog import query
from roadtally.functions.clock import MINUTE, elapsed, local_date
from roadtally.functions.filters import (
    ignition_off,
    ignition_on,
    has_vehicle_and_timestamp,
    moving_speed,
)
from roadtally.functions.numeric import positive_or_null
from roadtally.operators.reshape import union_by_name
from roadtally.operators.sequences import max_per_timestamp, label_runs, summarise_runs
from roadtally.operators.skew import salted_join
from roadtally.plans.scoring.habits import VEHICLE_DAY, find_day_trips
from roadtally.sources.extracts import read_feeds, read_table
from roadtally.sources.schemas import ACCELERATIONS, COLLISIONS, ENGINE, REALTIME, Feed
from roadtally.sources.warehouse import Warehouse

# A running engine reports every few minutes, so a longer gap implies a lost ignition-off event.
TRIP_TIMEOUT = 30 * MINUTE


def find_ignition_trips(engine_df: DataFrame) -> DataFrame:
    """Return one row per trip. `closed` is true if it ended by ignition-off rather than timeout."""
    odometer = positive_or_null("total_distance")
    # If on and off events share a timestamp, the off event is treated as last and ends the trip.
    ignition_events_df = max_per_timestamp(
        engine_df,
        on_event=when(ignition_on(), True),
        off_event=when(ignition_off(), True),
        on_odometer=when(ignition_on(), odometer),
        off_odometer=when(ignition_off(), odometer),
    )
    aggregations = {
        "started": (F.max, expr("on_event IS NOT NULL")),
        "closed": (F.max, expr("off_event IS NOT NULL")),
        "event_count": (F.sum, expr("if(on_event AND off_event, 2, 1)")),
        "odometer_low": (F.min, least("on_odometer", "off_odometer")),
        "odometer_high": (F.max, greatest("on_odometer", "off_odometer")),
    }
    labelled_df = label_runs(
        ignition_events_df, ["vehicle_id"], TRIP_TIMEOUT, ends_after="off_event"
    )
    trips_df = summarise_runs(
        labelled_df, ["vehicle_id"], aggregations, keep=col("started")
    )
    return trips_df.select(
        "vehicle_id",
        "start_time",
        "end_time",
        elapsed("start_time", "end_time").alias("duration_seconds"),
        "event_count",
        "closed",
        expr("odometer_high - odometer_low AS distance_km"),
    )


def summarise_day_trips(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Aggregate the readings, sudden accelerations and collisions within each day-trip.

    A day-trip lies within one local day, so each row joins to at most one candidate trip.
    """
    trip_keys = [*VEHICLE_DAY, "start_time", "end_time"]
    trips_df = find_day_trips(feeds[ENGINE].filter(has_vehicle_and_timestamp())).select(
        *trip_keys
    )
    columns_by_feed = {
        REALTIME: [lit(True).alias("reading"), moving_speed().alias("speed")],
        ACCELERATIONS: [lit(True).alias("acceleration")],
        COLLISIONS: [lit(True).alias("collision")],
    }
    events_df = union_by_name(
        feeds[feed]
        .filter(has_vehicle_and_timestamp())
        .select("vehicle_id", local_date().alias("local_date"), "timestamp", *columns)
        for feed, columns in columns_by_feed.items()
    )
    is_within_trip = col("timestamp").between(col("start_time"), col("end_time"))
    trip_events_df = salted_join(events_df, trips_df, VEHICLE_DAY).filter(
        is_within_trip
    )
    return (
        union_by_name([trips_df, trip_events_df])
        .groupBy(*trip_keys)
        .agg(
            count("reading").alias("readings"),
            count("speed").alias("moving_readings"),
            avg("speed").alias("avg_speed"),
            F.max("speed").alias("max_speed"),
            count("acceleration").alias("accelerations"),
            count("collision").alias("collisions"),
        )
    )


@query
def ignition_trips(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save ignition trips, including those that span midnight or lack an ignition-off event."""
    trips_df = find_ignition_trips(read_table(spark, data_dir, ENGINE))
    warehouse = warehouse or Warehouse.temporary(spark)
    return warehouse.save("ignition_trips", trips_df)


@query
def day_trip_driving_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise speeds, sudden accelerations and collisions for each day-trip."""
    feeds = read_feeds(spark, data_dir, (ENGINE, REALTIME, ACCELERATIONS, COLLISIONS))
    return summarise_day_trips(feeds)
