"""Sudden acceleration and collision counts per grid cell, and hotspot zone detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, lit

from roadtally.catalog import query
from roadtally.functions.geo import grid_cell
from roadtally.operators.regions import connected_regions
from roadtally.operators.reshape import union_by_name
from roadtally.operators.skew import salted_join
from roadtally.plans.driving.positions import (
    deduplicate_events,
    locate_events,
    position_fixes,
)
from roadtally.session import materialise
from roadtally.sources.extracts import read_tables
from roadtally.sources.schemas import ACCELERATIONS, COLLISIONS, PERIODIC

# Grid resolutions in cells per degree: about 800 m per cell for incidents and 200 m for hotspots.
INCIDENT_GRID = 128
HOTSPOT_GRID = 512

_CELL = ["cell_lat", "cell_lon"]
_ZONE = ["zone_lat", "zone_lon"]


def count_incidents_by_cell(
    accelerations_df: DataFrame, collisions_df: DataFrame, periodic_df: DataFrame
) -> DataFrame:
    """Count traffic and events per grid cell. Events with no location fall under a null cell."""
    fixes_df = position_fixes(periodic_df)
    events_df = union_by_name(
        [
            deduplicate_events(accelerations_df).withColumn("is_collision", lit(False)),
            deduplicate_events(collisions_df).withColumn("is_collision", lit(True)),
        ]
    )
    return (
        _with_cell(
            union_by_name(
                [fixes_df, locate_events(events_df, fixes_df).drop("vehicle_id")]
            ),
            INCIDENT_GRID,
        )
        .groupBy(*_CELL)
        .agg(
            count("vehicle_id").alias("fixes"),
            count_distinct("vehicle_id").alias("vehicles"),
            count_if(~col("is_collision")).alias("accelerations"),
            count_if("is_collision").alias("collisions"),
        )
    )


def find_hotspot_zones(events_df: DataFrame, periodic_df: DataFrame) -> DataFrame:
    """Return one row per hotspot cell with its zone, a connected component of hotspot cells.

    A cell is a hotspot if its event count is at least the mean over non-empty cells. Each zone is
    identified by its first cell.
    """
    located_df = locate_events(
        deduplicate_events(events_df), position_fixes(periodic_df)
    ).dropna()
    cell_counts_df = materialise(
        _with_cell(located_df, HOTSPOT_GRID)
        .groupBy(*_CELL)
        .agg(count("*").alias("event_count"))
    )
    hotspots_df = cell_counts_df.filter(
        col("event_count") >= cell_counts_df.agg(avg("event_count")).scalar()
    )
    zoned_df = connected_regions(hotspots_df).toDF(*hotspots_df.columns, *_ZONE)
    zone_stats_df = zoned_df.groupBy(*_ZONE).agg(
        count("*").alias("zone_cells"), F.sum("event_count").alias("zone_events")
    )
    return salted_join(zoned_df, zone_stats_df, _ZONE).select(
        *zoned_df.columns, "zone_cells", "zone_events"
    )


def _with_cell(positions_df: DataFrame, cells_per_degree: int) -> DataFrame:
    return positions_df.withColumns(
        {
            "cell_lat": grid_cell("latitude", cells_per_degree),
            "cell_lon": grid_cell("longitude", cells_per_degree),
        }
    )


@query
def incident_location_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sudden accelerations and collisions per grid cell, alongside its traffic volume."""
    return count_incidents_by_cell(
        *read_tables(spark, data_dir, ACCELERATIONS, COLLISIONS, PERIODIC)
    )


@query
def acceleration_hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with many sudden accelerations into zones of arbitrary shape."""
    return find_hotspot_zones(*read_tables(spark, data_dir, ACCELERATIONS, PERIODIC))
