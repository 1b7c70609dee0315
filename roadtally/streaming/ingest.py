"""Append-only streams that ingest telemetry by local date and deduplicate acceleration events."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadtally.functions.clock import local_date, local_month
from roadtally.operators.reshape import union_feeds
from roadtally.sources.schemas import (
    ACCELERATIONS,
    DATE,
    REAL,
    SCORE_FEEDS,
    Feed,
    TableSpec,
    columns,
)
from roadtally.sources.warehouse import Table, Warehouse
from roadtally.streaming.site import StreamSite

# Keep input splits small: each task sorts all its rows by date before writing, and in memory they
# take about 15 times their Parquet size.
_SPLIT_BYTES = 16 * 2**20

DISTINCT_ACCELERATIONS = TableSpec(
    "sudden_acceleration_distinct",
    StructType([*ACCELERATIONS.payload, *columns(local_month=DATE)]),
    partition_by=("local_month",),
)


def ingest_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the sink table for a feed. Streams and batch loads cannot share a warehouse."""
    return warehouse.table(feed.table("local_date"))


def start_ingest(
    site: StreamSite, feeds: Iterable[Feed] = SCORE_FEEDS
) -> list[StreamingQuery]:
    """Append all rows unchanged, partitioned by local date, including late and early arrivals."""
    return [
        site.append(
            _partition_by_local_date(site.all_rows(feed, _SPLIT_BYTES)),
            ingest_table(site.warehouse, feed),
        )
        for feed in feeds
    ]


def _partition_by_local_date(df: DataFrame) -> DataFrame:
    """Add `local_date` and colocate rows with the same date.

    Nearly all rows arrive on their event date and map from their folder to one partition without a
    shuffle. The rest span many dates and are rebalanced to avoid a small file per task and date.
    """
    dated_df = df.withColumn("local_date", local_date())
    is_same_day = col("local_date").eqNullSafe(col("folder_date"))
    rebalanced_df = dated_df.filter(~is_same_day).hint(
        "rebalance", "local_date", "folder_date"
    )
    return dated_df.filter(is_same_day).unionByName(rebalanced_df)


def ingested_days(
    warehouse: Warehouse, feeds: Iterable[Feed] = SCORE_FEEDS
) -> DataFrame:
    """Count the ingested rows, late rows and distinct vehicles per feed and local date."""
    feed_dfs = {feed: ingest_table(warehouse, feed).read() for feed in feeds}
    return (
        union_feeds(
            feed_dfs, lambda df: df.select("local_date", "folder_date", "vehicle_id")
        )
        .groupBy("source", "local_date")
        .agg(
            count("*").alias("row_count"),
            expr("count_if(folder_date > local_date) AS late_rows"),
            count_distinct("vehicle_id").alias("vehicles"),
        )
    )


def start_deduplication(site: StreamSite) -> list[StreamingQuery]:
    """Append the first occurrence of each sudden acceleration and drop later duplicates."""
    # Normalise float keys: the state store compares bytes, which differ between 0 and -0 and
    # between NaN representations.
    normalised_keys = {
        f"{name}_key": expr(f"nanvl({name} + 0D, double('NaN'))")
        for name in ACCELERATIONS.columns_of_type(REAL)
    }
    deduplicated_df = (
        site.watermarked_rows(ACCELERATIONS)
        .withColumns(normalised_keys)
        .dropDuplicates(
            ["vehicle_id", "event_time", "gear_position_mode", *normalised_keys]
        )
        .withColumn("local_month", local_month())
    )
    return [site.append(deduplicated_df, site.warehouse.table(DISTINCT_ACCELERATIONS))]


def read_distinct_accelerations(warehouse: Warehouse) -> DataFrame:
    """Return the deduplicated sudden accelerations written so far."""
    return warehouse.table(DISTINCT_ACCELERATIONS).read().drop("local_month")
