"""Vehicle positions: GPS fixes, legs between consecutive fixes, and event geolocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from roadtally.catalog import query
from roadtally.functions.clock import (
    HOUR,
    MINUTE,
    PERIODIC_GAP_SECONDS,
    elapsed,
    local_date,
)
from roadtally.functions.filters import has_vehicle_and_timestamp
from roadtally.functions.geo import great_circle_km, has_gps_fix
from roadtally.functions.numeric import positive_or_null, value_range
from roadtally.operators.asof import asof_join_nearest
from roadtally.operators.sequences import with_previous
from roadtally.sources.extracts import read_tables
from roadtally.sources.schemas import ENGINE, PERIODIC

# Legs with an implied speed above this, in km/h, are treated as GPS jumps rather than movement.
JUMP_SPEED = 300

# Maximum time difference between an event and the GPS fix used to geolocate it.
MAX_FIX_OFFSET_SECONDS = 5 * MINUTE


def position_fixes(periodic_df: DataFrame) -> DataFrame:
    """Deduplicate fixes by vehicle and timestamp, keeping the minimum (`latitude`, `longitude`)."""
    position = expr(
        "struct(location_latitude AS latitude, location_longitude AS longitude)"
    )
    return (
        periodic_df.filter(has_vehicle_and_timestamp() & has_gps_fix())
        .groupBy("vehicle_id", "timestamp")
        .agg(F.min(position).alias("position"))
        .select("vehicle_id", "timestamp", "position.*")
    )


def with_legs(fixes_df: DataFrame) -> DataFrame:
    """Add the previous fix, the distance from it (`leg_km`) and a GPS `jump` flag.

    The added columns are null for the first fix of a journey.
    """
    distance_km = great_circle_km(
        "previous_latitude", "previous_longitude", "latitude", "longitude"
    )
    speed = col("leg_km") / elapsed("previous_timestamp", "timestamp", HOUR)
    return (
        with_previous(
            fixes_df, ["vehicle_id"], PERIODIC_GAP_SECONDS, ["latitude", "longitude"]
        )
        .withColumn("leg_km", distance_km)
        .withColumn("jump", speed > JUMP_SPEED)
    )


def deduplicate_events(events_df: DataFrame) -> DataFrame:
    """Return distinct (`vehicle_id`, `timestamp`) pairs so that retransmitted events count once."""
    return (
        events_df.filter(has_vehicle_and_timestamp())
        .select("vehicle_id", "timestamp")
        .distinct()
    )


def locate_events(events_df: DataFrame, fixes_df: DataFrame) -> DataFrame:
    """Add `latitude` and `longitude` from the vehicle's nearest fix in time; null if unmatched."""
    located_df = asof_join_nearest(
        events_df, fixes_df, ["vehicle_id"], MAX_FIX_OFFSET_SECONDS
    )
    return located_df.select(*events_df.columns, "match.latitude", "match.longitude")


def total_distance(periodic_df: DataFrame, engine_df: DataFrame) -> DataFrame:
    """Compute GPS and odometer distance for each vehicle and local day with at least one fix."""
    group_keys = ["vehicle_id", local_date().alias("local_date")]
    gps_distance_df = (
        with_legs(position_fixes(periodic_df))
        .groupBy(*group_keys)
        .agg(
            count("*").alias("fixes"),
            count_if("jump").alias("jumps"),
            expr("sum(if(NOT jump, leg_km, 0D)) AS gps_km"),
        )
    )
    odometer_distance_df = (
        engine_df.filter(has_vehicle_and_timestamp())
        .groupBy(*group_keys)
        .agg(value_range(positive_or_null("total_distance")).alias("odometer_km"))
    )
    return gps_distance_df.join(
        odometer_distance_df, ["vehicle_id", "local_date"], "left"
    )


@query
def gps_distance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's daily GPS distance to cross-check the odometer."""
    return total_distance(*read_tables(spark, data_dir, PERIODIC, ENGINE))
