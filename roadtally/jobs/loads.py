"""Load landing folders into the warehouse's telemetry tables.

Telemetry tables are partitioned by local event date, then by arrival date. A load therefore
overwrites whole partitions without reading or rewriting existing rows, and reloading a folder
replaces exactly the rows previously loaded from it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from roadtally.functions.clock import Period, local_date
from roadtally.operators.reshape import union_feeds
from roadtally.session import map_concurrently
from roadtally.sources.landing import Landing
from roadtally.sources.schemas import ALL_FEEDS, HABIT_STAGING, HABITS, SCORES, Feed
from roadtally.sources.warehouse import Table, Warehouse

_PARTITION_COLUMNS = ("local_date", "folder_date")


def feed_table(warehouse: Warehouse, feed: Feed) -> Table:
    """Return the target table for a feed."""
    return warehouse.table(feed.table(*_PARTITION_COLUMNS))


def create_tables(warehouse: Warehouse) -> None:
    """Create any missing declared tables and validate the definitions of existing ones."""
    specs = [
        *(feed.table(*_PARTITION_COLUMNS) for feed in ALL_FEEDS),
        HABIT_STAGING,
        SCORES,
        HABITS,
    ]
    map_concurrently(warehouse.spark, warehouse.table, specs)


def overwrite_arrivals(table: Table, incoming_df: DataFrame, period: Period) -> None:
    """Replace the rows whose local date or arrival date is in `period` with `incoming_df`.

    The input is scanned once. Nearly all rows are on time and are written to their final files
    without a shuffle. The rest span many dates, so they are staged and compacted separately to
    avoid creating many small files.
    """
    on_time_date = when(local_date() == col("folder_date"), col("folder_date"))
    with table.scratch() as scratch:
        staging_dir = scratch / "arrivals"
        writer = incoming_df.withColumn("local_date", on_time_date).write
        writer.partitionBy(*_PARTITION_COLUMNS).parquet(staging_dir.path)
        staged_df = table.spark.read.schema(table.spec.schema).parquet(staging_dir.path)
        remaining_df = staged_df.filter("local_date IS NULL").withColumn(
            "local_date", local_date()
        )
        table.replace(remaining_df, local_date=period, folder_date=period)
        for partition in staging_dir.glob("local_date=[0-9]*/folder_date=*"):
            table.adopt(partition)


def load_feeds(
    landing: Landing, warehouse: Warehouse, feeds: Iterable[Feed], period: Period
) -> None:
    """Load each feed's folders for `period` concurrently. All loads must succeed.

    No data is modified unless the period is bounded, all files have the declared columns, and every
    source folder of the period's existing rows is still present.
    """
    if not (period.first and period.last):
        raise ValueError(
            "A load replaces its whole period, so that needs a first and a last day."
        )

    def read_and_validate(feed: Feed) -> tuple[Table, DataFrame]:
        incoming_df = landing.read(feed, period)
        table = feed_table(warehouse, feed)
        if missing := table.days_of("folder_date", period) - landing.folder_days(
            feed, period
        ):
            raise FileNotFoundError(
                f"{feed.name}: the folder of {min(missing)} is not in {landing.root.path}, so the load"
                " would erase the rows that came from it. To do that, create it empty."
            )
        return table, incoming_df

    validated = map_concurrently(warehouse.spark, read_and_validate, feeds)
    create_tables(warehouse)
    map_concurrently(
        warehouse.spark, lambda args: overwrite_arrivals(*args, period), validated
    )


def read_loaded_partitions(
    warehouse: Warehouse, feeds: Iterable[Feed], period: Period
) -> dict[Feed, DataFrame]:
    """Read each feed's rows whose local date and arrival date are both in `period`."""
    arrival_filter = period.holds_date("folder_date")
    return {
        feed: feed_table(warehouse, feed).read(period).filter(arrival_filter)
        for feed in feeds
    }


def summarise_stored_days(warehouse: Warehouse, feeds: Iterable[Feed]) -> DataFrame:
    """Return the stored row count and timestamp range per feed and local date."""
    return union_feeds(
        {feed: feed_table(warehouse, feed).read() for feed in feeds},
        lambda df: df.groupBy("local_date").agg(
            count("*").alias("row_count"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        ),
    )
