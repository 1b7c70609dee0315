"""Prepare telemetry for loading: validate rows and export them to daily landing partitions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from roadtally.catalog import query
from roadtally.functions.clock import ALL_TIME, Period
from roadtally.operators.reshape import union_by_name, union_feeds
from roadtally.session import map_concurrently, new_workspace
from roadtally.sources.extracts import read_feeds
from roadtally.sources.files import Folder
from roadtally.sources.landing import Landing, day_folder_path
from roadtally.sources.schemas import ALL_FEEDS, TEXT, TEXT_WIDTHS, Feed, TableSpec
from roadtally.sources.warehouse import Warehouse

ACCEPTED = "ok"


def row_status(feed: Feed) -> Column:
    """Return the reason code of the first validation check that a row fails, or 'ok'."""
    too_long = (
        f"octet_length({c}) > {TEXT_WIDTHS[c]}" for c in feed.columns_of_type(TEXT)
    )
    return (
        when(expr(" OR ".join(too_long)), "too_long")
        .when(expr("timestamp IS NULL"), "no_timestamp")
        .when(expr("vehicle_id IS NULL OR vehicle_id = ''"), "no_vehicle")
        .otherwise(ACCEPTED)
    )


def validate_feeds(
    data_dir: str, output: Warehouse, selected_feeds: Iterable[Feed] = ALL_FEEDS
) -> DataFrame:
    """Split each feed into the tables `<feed>` and `<feed>_quarantine`, and count rows by status.

    Each row is read once and no value is changed. `output` can then serve as a data directory of
    accepted rows. A missing or mistyped column in any file fails the run before it writes anything.
    """
    if Folder(output.spark, data_dir).uri == output.root.uri:
        raise ValueError(
            "The output must differ from the data folder, or it would replace it."
        )
    feeds = read_feeds(output.spark, data_dir, selected_feeds)

    def validate_feed(feed: Feed) -> DataFrame:
        status_df = feeds[feed].withColumn("status", row_status(feed))
        accepted_table = output.table(TableSpec(feed.name, feed.schema))
        with accepted_table.scratch() as scratch_dir:
            staging_dir = scratch_dir / "judged"
            status_df.write.partitionBy("status").parquet(staging_dir.path)
            staged_df = output.spark.read.schema(status_df.schema).parquet(
                staging_dir.path
            )
            rejected_df = staged_df.filter(col("status") != ACCEPTED)
            quarantined_df = output.save(f"{feed.name}_quarantine", rejected_df)
            accepted_table.overwrite(staged_df.limit(0))
            for partition_dir in staging_dir.glob(f"status={ACCEPTED}"):
                accepted_table.adopt(partition_dir)
        return quarantined_df.unionByName(
            accepted_table.read().withColumn("status", lit(ACCEPTED))
        )

    return union_feeds(
        dict(zip(feeds, map_concurrently(output.spark, validate_feed, feeds))),
        lambda df: df.groupBy("folder_date", "status").agg(
            count("*").alias("row_count")
        ),
    )


def export_feeds(
    feeds: Mapping[Feed, DataFrame], landing: Landing, arrival_period: Period = ALL_TIME
) -> None:
    """Write the rows that arrived during `arrival_period` to their daily landing partitions."""

    def export_feed(feed: Feed) -> None:
        landing.write(
            feed, feeds[feed].filter(arrival_period.holds_date("folder_date"))
        )

    map_concurrently(landing.spark, export_feed, feeds)


def list_day_folders(landing: Landing, feeds: Iterable[Feed]) -> DataFrame:
    """Return each landing partition's path, row count, distinct vehicle count and time range."""
    return union_by_name(
        landing.read(feed)
        .groupBy("folder_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("vehicle_id").alias("vehicles"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
        .select(day_folder_path(feed).alias("path"), "*")
        .drop("folder_date")
        for feed in feeds
    )


@query
def schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate rows against the declared schemas and quarantine invalid ones."""
    return validate_feeds(data_dir, Warehouse.temporary(spark))


@query
def day_folder_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six feeds to daily landing partitions and list the partitions written."""
    landing = Landing(spark, new_workspace(spark))
    export_feeds(read_feeds(spark, data_dir, ALL_FEEDS), landing)
    return list_day_folders(landing, ALL_FEEDS)
