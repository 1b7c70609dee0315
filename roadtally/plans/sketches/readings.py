"""Estimate percentiles and heavy hitters in one pass, shuffling only fixed-size sketches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
)

from roadtally.catalog import query
from roadtally.functions.clock import local_date
from roadtally.functions.filters import is_driving
from roadtally.functions.numeric import finite
from roadtally.operators.reshape import union_feeds
from roadtally.sources.extracts import read_feeds, read_table
from roadtally.sources.schemas import REALTIME, SCORE_FEEDS, Feed

DRIVING_SENSORS = ("vehicle_speed", "engine_rpm", "coolant_temp", "brake_pressure")
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000

# An id is a heavy hitter if it accounts for at least 1% of a feed's rows. The reporting threshold
# is lower to allow for the estimation error, which is below 0.05% of the rows.
MIN_REPORTED_SHARE = 0.0075
MAX_TRACKED_IDS = 10_000


def estimate_percentiles(realtime_df: DataFrame) -> DataFrame:
    """Estimate fleet-wide percentiles of readings taken while driving, per local day and sensor."""
    return (
        realtime_df.filter(is_driving() & col("timestamp").isNotNull())
        .withColumns({name: finite(name).cast("double") for name in DRIVING_SENSORS})
        .groupBy(local_date().alias("local_date"))
        .agg(array(*map(_sensor_percentiles, DRIVING_SENSORS)).alias("sensors"))
        .select("local_date", inline("sensors"))
        .filter("readings > 0")
        .withColumns(
            {name: col("levels")[index] for index, name in enumerate(PERCENTILES)}
        )
        .drop("levels")
    )


def _sensor_percentiles(name: str) -> Column:
    return struct(
        lit(name).alias("sensor"),
        count(name).alias("readings"),
        percentile_approx(name, list(PERCENTILES.values()), RANK_ACCURACY).alias(
            "levels"
        ),
    )


def estimate_frequent_ids(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the ids with about 1% or more of each feed's rows, and their estimated row counts."""
    top_k = expr(
        f"approx_top_k(vehicle_id, {int(1 / MIN_REPORTED_SHARE) + 1}, {MAX_TRACKED_IDS})"
    )

    def find_frequent_ids(df: DataFrame) -> DataFrame:
        return (
            df.filter("vehicle_id IS NOT NULL")
            .agg(top_k.alias("top"), count("*").alias("total_rows"))
            .selectExpr("inline(top) AS (vehicle_id, estimated_rows)", "total_rows")
            .filter(col("estimated_rows") >= col("total_rows") * MIN_REPORTED_SHARE)
        )

    return union_feeds(feeds, find_frequent_ids)


@query
def approx_sensor_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet's daily percentiles of speed, rpm, coolant and brake pressure."""
    return estimate_percentiles(read_table(spark, data_dir, REALTIME))


@query
def approx_chatty_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter vehicle ids in each feed, using memory independent of fleet size."""
    return estimate_frequent_ids(read_feeds(spark, data_dir, SCORE_FEEDS))
