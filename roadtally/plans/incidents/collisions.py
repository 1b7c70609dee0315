"""Pre-collision activity and nearby vehicle detection."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    collect_set,
    count_distinct,
    explode,
    expr,
    floor,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from roadtally.catalog import query
from roadtally.functions.clock import DAY, MINUTE, interval, time_bucket
from roadtally.functions.filters import has_vehicle_and_timestamp
from roadtally.functions.geo import EARTH_RADIUS_KM, cartesian_km
from roadtally.functions.numeric import finite, is_finite
from roadtally.operators.lookback import labels_before, aggregate_lookback
from roadtally.operators.reshape import union_by_name
from roadtally.operators.skew import salted_join
from roadtally.plans.driving.positions import (
    deduplicate_events,
    locate_events,
    position_fixes,
)
from roadtally.session import materialise
from roadtally.sources.extracts import read_feeds, read_tables
from roadtally.sources.schemas import (
    ACCELERATIONS,
    COLLISIONS,
    PERIODIC,
    REALTIME,
    WARNINGS,
    Feed,
)

# Lookback windows, in seconds, for driving activity and warning lights before a collision.
DRIVING_LOOKBACK = 5 * MINUTE
WARNING_LOOKBACK = DAY

# Another vehicle counts as nearby if it has a GPS fix within this distance and time of a collision.
NEARBY_KM = 1
NEARBY_SECONDS = 10 * MINUTE

_COLLISION_KEYS = ["vehicle_id", "timestamp"]
_BOX_KEYS = ["box_x", "box_y", "box_z", "box_time"]

# Smaller boxes fit the search radius more closely, but replicate each collision more times.
_BOXES_PER_RADIUS = 2
_BOX_KM = NEARBY_KM / _BOXES_PER_RADIUS


def summarise_pre_collision_activity(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return each collision's damage and the preceding speeds, accelerations and warning types."""
    valid_feeds = {
        feed: df.filter(has_vehicle_and_timestamp()) for feed, df in feeds.items()
    }
    max_damage = F.max(finite("damage")).alias("damage")
    collisions_df = materialise(
        valid_feeds[COLLISIONS].groupBy(*_COLLISION_KEYS).agg(max_damage)
    )
    driving_df = union_by_name(
        [
            valid_feeds[REALTIME]
            .filter(is_finite("vehicle_speed"))
            .select(*_COLLISION_KEYS, "vehicle_speed"),
            valid_feeds[ACCELERATIONS].select(*_COLLISION_KEYS),
        ]
    )
    is_reading = col("vehicle_speed").isNotNull()
    aggregations = {
        "readings": (F.sum, is_reading.cast("int")),
        "max_speed": (F.max, col("vehicle_speed")),
        "last": (F.max, when(is_reading, struct("timestamp", "vehicle_speed"))),
        "accelerations": (F.sum, (~is_reading).cast("int")),
    }
    lookback_stats_df = aggregate_lookback(
        collisions_df, driving_df, ["vehicle_id"], DRIVING_LOOKBACK, aggregations
    )
    warning_types_df = (
        labels_before(
            collisions_df,
            valid_feeds[WARNINGS],
            ["vehicle_id"],
            "type",
            WARNING_LOOKBACK,
        )
        .groupBy(*_COLLISION_KEYS)
        .agg(sort_array(collect_set("type")).alias("types"))
    )
    return (
        collisions_df.join(lookback_stats_df, _COLLISION_KEYS)
        .join(warning_types_df, _COLLISION_KEYS, "left")
        .selectExpr(
            "vehicle_id",
            "timestamp AS collision_time",
            "damage",
            "coalesce(readings, 0) AS readings",
            "max_speed",
            "last.vehicle_speed AS last_speed",
            "coalesce(accelerations, 0) AS accelerations",
            "coalesce(types, array()) AS warning_types",
        )
    )


def count_nearby_vehicles(
    collisions_df: DataFrame, periodic_df: DataFrame
) -> DataFrame:
    """Return the nearby vehicle count and distance to the nearest one per geolocated collision.

    Rows are bucketed into spatiotemporal boxes, and each collision joins only to fixes in boxes
    that overlap its search range. The boxes use earth-centred coordinates, so the poles and the
    antimeridian need no special handling.
    """
    fixes_df = materialise(position_fixes(periodic_df))
    located_df = materialise(
        locate_events(deduplicate_events(collisions_df), fixes_df).filter(
            "latitude IS NOT NULL"
        )
    )
    earth_diameter_km = 2 * EARTH_RADIUS_KM
    chord_km = sqrt(
        sum((col(f"fix.{axis}") - col(f"site.{axis}")) ** 2 for axis in "xyz")
    )
    nearby_df = (
        candidate_pairs(located_df, fixes_df)
        .filter(expr("abs(fix.timestamp - site.timestamp)") <= interval(NEARBY_SECONDS))
        .filter(chord_km <= earth_diameter_km * math.sin(NEARBY_KM / earth_diameter_km))
        .filter("fix.vehicle_id != site.vehicle_id")
        .groupBy("site.vehicle_id", "site.timestamp")
        .agg(
            count_distinct("fix.vehicle_id").alias("vehicles"),
            (
                1000 * earth_diameter_km * asin(F.min(chord_km) / earth_diameter_km)
            ).alias("nearest_metres"),
        )
    )
    return located_df.join(nearby_df, _COLLISION_KEYS, "left").selectExpr(
        "vehicle_id",
        "timestamp AS collision_time",
        "latitude",
        "longitude",
        "coalesce(vehicles, 0) AS nearby_vehicles",
        "nearest_metres",
    )


def candidate_pairs(sites_df: DataFrame, fixes_df: DataFrame) -> DataFrame:
    """Pair each `site` with every `fix` that may be in its search range, without duplicates."""
    neighbour_boxes_df = _assign_boxes(sites_df, "site")
    for axis in _BOX_KEYS:
        box_range = sequence(
            col(axis) - _BOXES_PER_RADIUS, col(axis) + _BOXES_PER_RADIUS
        )
        neighbour_boxes_df = neighbour_boxes_df.withColumn(axis, explode(box_range))

    def box_distance_sql(point_template: str, sign: str) -> str:
        """Build SQL for the minimum (-) or maximum (+) distance from a point to the box."""
        centre_offsets = (
            f"abs((box_{axis} + 0.5D) * {_BOX_KM} - {point_template.format(axis)})"
            for axis in "xyz"
        )
        squared_terms = (
            f"pow(greatest({offset} {sign} {_BOX_KM / 2}, 0), 2)"
            for offset in centre_offsets
        )
        return f"sqrt({' + '.join(squared_terms)})"

    # Only boxes that intersect the earth's surface can contain a fix. Allow 1 m for rounding error.
    candidate_boxes_df = neighbour_boxes_df.filter(
        f"{box_distance_sql('site.{}', '-')} <= {NEARBY_KM + 0.001}"
        f" AND {box_distance_sql('0', '-')} <= {EARTH_RADIUS_KM + 0.001}"
        f" AND {box_distance_sql('0', '+')} >= {EARTH_RADIUS_KM - 0.001}"
    )
    return salted_join(_assign_boxes(fixes_df, "fix"), candidate_boxes_df, _BOX_KEYS)


def _assign_boxes(positions_df: DataFrame, struct_name: str) -> DataFrame:
    return positions_df.withColumns(cartesian_km("latitude", "longitude")).select(
        struct("vehicle_id", "timestamp", *"xyz").alias(struct_name),
        *(floor(col(axis) / _BOX_KM).alias(f"box_{axis}") for axis in "xyz"),
        time_bucket(NEARBY_SECONDS // _BOXES_PER_RADIUS).alias("box_time"),
    )


@query
def collision_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the driving activity and warning lights preceding each collision."""
    feeds = read_feeds(spark, data_dir, (COLLISIONS, REALTIME, ACCELERATIONS, WARNINGS))
    return summarise_pre_collision_activity(feeds)


@query
def collision_nearby_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocate each collision and count nearby vehicles as possible parties or witnesses."""
    return count_nearby_vehicles(*read_tables(spark, data_dir, COLLISIONS, PERIODIC))
