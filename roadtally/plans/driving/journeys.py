"""Journeys sessionised from GPS fixes, with origin-destination flows and recurring routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    dense_rank,
    desc,
    expr,
    median,
    size,
    struct,
)

from roadtally.catalog import query
from roadtally.functions.clock import (
    MINUTE,
    PERIODIC_GAP_SECONDS,
    elapsed,
    epoch_micros,
    local_date,
)
from roadtally.functions.filters import has_vehicle_and_timestamp
from roadtally.functions.geo import grid_cell, has_gps_fix
from roadtally.operators.histograms import histogram, percentiles
from roadtally.operators.regions import with_dominant_cell
from roadtally.operators.sessions import sessionise
from roadtally.plans.driving.positions import position_fixes, with_legs
from roadtally.session import materialise
from roadtally.sources.extracts import read_table
from roadtally.sources.schemas import PERIODIC

# Grid resolutions in cells per degree: about 3 km per cell for flows and 800 m for route matching.
AREA_GRID = 32
PLACE_GRID = 128

# Minimum number of distinct days on which a route must be driven to count as recurring.
MIN_ROUTE_DAYS = 3

# Journeys are excluded from route matching if they are shorter than this distance or if more than
# this fraction of their legs are GPS jumps, which happens when several vehicles share an id.
MIN_ROUTE_KM = 0.5
MAX_JUMP_SHARE = 0.5

_FLOW_KEYS = ["origin_lat", "origin_lon", "destination_lat", "destination_lon"]
_ROUTE_KEYS = ["vehicle_id", "origin_hub", "destination_hub", "middle_hub"]


def count_flows(periodic_df: DataFrame) -> DataFrame:
    """Return the journey count, vehicle count and median duration per origin-destination pair."""
    position_cols = [
        col("location_latitude").alias("lat"),
        col("location_longitude").alias("lon"),
    ]
    # At both endpoints, break timestamp ties by lowest latitude, then lowest longitude.
    endpoint_aggregations = {
        "origin": (F.min, struct(epoch_micros(), *position_cols)),
        "destination": (F.min, struct(-epoch_micros(), *position_cols)),
    }
    journeys_df = materialise(
        sessionise(
            periodic_df.filter(has_vehicle_and_timestamp() & has_gps_fix()),
            ["vehicle_id"],
            PERIODIC_GAP_SECONDS,
            endpoint_aggregations,
        )
        .filter("start_time < end_time")
        .select(
            "vehicle_id",
            *(
                grid_cell(name.replace("_", "."), AREA_GRID).alias(name)
                for name in _FLOW_KEYS
            ),
            elapsed("start_time", "end_time", MINUTE).alias("value"),
        )
    )
    flow_counts_df = journeys_df.groupBy(*_FLOW_KEYS).agg(
        count("*").alias("journeys"), count_distinct("vehicle_id").alias("vehicles")
    )
    durations_df = percentiles(
        histogram(journeys_df, _FLOW_KEYS), _FLOW_KEYS, {"median_minutes": 0.5}
    )
    return flow_counts_df.join(durations_df, _FLOW_KEYS)


def find_routes(periodic_df: DataFrame, min_days: int = MIN_ROUTE_DAYS) -> DataFrame:
    """Return one row per journey with its recurring route and deviation from the median duration.

    Journeys share a route if their origin, destination and path centroid all match, so a different
    road between the same endpoints is a separate route. `route_id` ranks a vehicle's routes by
    descending journey count. It and the route statistics are null for non-recurring journeys.

    A vehicle's journeys are over ten minutes apart, which bounds the window partition sizes.
    """
    journeys_df = _summarise_journeys(periodic_df)
    for key_count, waypoint in enumerate(("origin", "destination", "middle"), start=1):
        cell_cols = (
            grid_cell(f"{waypoint}_{axis}", PLACE_GRID)
            for axis in ("latitude", "longitude")
        )
        journeys_df = with_dominant_cell(
            journeys_df, _ROUTE_KEYS[:key_count], *cell_cols, name=f"{waypoint}_hub"
        )

    route_window = Window.partitionBy(*_ROUTE_KEYS)
    route_stats = {
        "route_journeys": count("*").over(route_window),
        "route_days": size(
            collect_set(local_date("start_time")).over(route_window)
        ).cast("long"),
        "route_km": median("distance_km").over(route_window),
        "route_minutes": median("minutes").over(route_window),
    }
    frequency_order = [desc("route_journeys"), *_ROUTE_KEYS]
    rank_window = Window.partitionBy("vehicle_id", "recurs").orderBy(*frequency_order)
    return (
        journeys_df.withColumns(route_stats)
        .withColumn(
            "recurs", col("middle_hub").isNotNull() & (col("route_days") >= min_days)
        )
        .withColumn("route_id", dense_rank().over(rank_window).cast("long"))
        .selectExpr(
            "vehicle_id",
            "start_time",
            "end_time",
            "origin_latitude",
            "origin_longitude",
            "destination_latitude",
            "destination_longitude",
            "distance_km",
            "minutes",
            *(
                f"if(recurs, {name}, NULL) AS {name}"
                for name in ("route_id", *route_stats)
            ),
            "if(recurs, minutes - route_minutes, NULL) AS minutes_over_usual",
        )
    )


def _summarise_journeys(periodic_df: DataFrame) -> DataFrame:
    """Compute each journey's endpoints, distance and path centroid, excluding GPS jumps.

    The centroid (`middle_*`) is distance-weighted, so waiting in traffic does not affect it. It is
    null for journeys excluded from route matching.
    """

    def null_if_jump(sql_expr: str) -> Column:
        return expr(f"if(NOT jump, {sql_expr}, NULL)")

    aggregations = {
        "first": (
            F.min,
            null_if_jump("struct(timestamp, previous_latitude, previous_longitude)"),
        ),
        "last": (F.max, null_if_jump("struct(timestamp, latitude, longitude)")),
        "km": (F.sum, null_if_jump("leg_km")),
        "north": (F.sum, null_if_jump("leg_km * (previous_latitude + latitude) / 2")),
        "east": (F.sum, null_if_jump("leg_km * (previous_longitude + longitude) / 2")),
        "legs": (F.sum, expr("int(jump IS NOT NULL)")),
        "jumps": (F.sum, expr("int(jump)")),
    }
    is_route_eligible = f"km >= {MIN_ROUTE_KM} AND jumps <= legs * {MAX_JUMP_SHARE}"
    return (
        sessionise(
            with_legs(position_fixes(periodic_df)),
            ["vehicle_id"],
            PERIODIC_GAP_SECONDS,
            aggregations,
        )
        .filter("legs > 0")
        .withColumn("minutes", elapsed("start_time", "end_time", MINUTE))
        .selectExpr(
            "vehicle_id",
            "start_time",
            "end_time",
            "minutes",
            "coalesce(km, 0D) AS distance_km",
            "first.previous_latitude AS origin_latitude",
            "first.previous_longitude AS origin_longitude",
            "last.latitude AS destination_latitude",
            "last.longitude AS destination_longitude",
            f"if({is_route_eligible}, north / km, NULL) AS middle_latitude",
            f"if({is_route_eligible}, east / km, NULL) AS middle_longitude",
        )
    )


@query
def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count journeys between grid cells and compute their median duration."""
    return count_flows(read_table(spark, data_dir, PERIODIC))


@query
def recurring_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each journey to a recurring route of its vehicle and compare it to the route median."""
    return find_routes(read_table(spark, data_dir, PERIODIC))
