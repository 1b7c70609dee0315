"""An index of the local dates in each landing partition, used to prune reads during repairs."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from roadtally.functions.clock import Period, local_date
from roadtally.operators.reshape import union_feeds
from roadtally.sources.landing import Landing
from roadtally.sources.schemas import DATE, TEXT, Feed, TableSpec, columns
from roadtally.sources.warehouse import Table

LANDING_DAYS = TableSpec(
    "landing_days", columns(source=TEXT, folder_date=DATE, local_date=DATE)
)


def update_day_index(
    landing: Landing, table: Table, feeds: Iterable[Feed], changed: Period
) -> None:
    """Update the index incrementally, reading only partitions that may have changed.

    These are new partitions, the latest indexed partition, and those in `changed`.
    """
    indexed_days, updates = _folders(table.read()), {}
    for feed in feeds:
        unchanged_days = {
            day
            for day in sorted(indexed_days.get(feed.name, []))[:-1]
            if day not in changed
        }
        updates[feed] = landing.read(feed, landing.folder_days(feed) - unchanged_days)
    entries_df = union_feeds(updates, lambda df: df.select("folder_date", local_date()))
    table.rewrite(lambda existing_df: existing_df.union(entries_df).distinct())


def read_days(
    landing: Landing, table: Table, feeds: Iterable[Feed], days: Collection[date]
) -> dict[Feed, DataFrame]:
    """For each feed, read all rows of the partitions indexed under any of the local `days`."""
    folder_dates = _folders(table.read().filter(col("local_date").isin(list(days))))
    return {feed: landing.read(feed, folder_dates.get(feed.name, [])) for feed in feeds}


def _folders(index_df: DataFrame) -> dict[str, list[date]]:
    return dict(index_df.groupBy("source").agg(collect_set("folder_date")).collect())
