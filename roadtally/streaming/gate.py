"""Validate landing files and feed them to a streaming job in batches, oldest folder first.

Spark processes a backlog by file modification time, which may not match folder order after a bulk
copy. The watermark would then drop rows that were on time. To avoid this, a stream of file names
monitors the landing zone and runs the actual job on each batch of folders that contain new files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from roadtally.functions.clock import days_before
from roadtally.operators.reshape import union_feeds
from roadtally.sources.files import Folder
from roadtally.sources.landing import Landing
from roadtally.sources.schemas import Feed
from roadtally.streaming.site import (
    MAX_LAG_DAYS,
    OutOfOrderError,
    StreamSite,
    await_all,
    is_on_time,
)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job and its input feeds. Set `needs_order` if it evicts state for older days."""

    name: str
    feeds: Sequence[Feed]
    start: Callable[[StreamSite], list[StreamingQuery]]
    needs_order: bool = False


def start_stream(site: StreamSite, job: StreamJob) -> StreamingQuery:
    """Start a query that runs the job on new files in the landing zone.

    The query fails before processing a file with an invalid schema, or one whose rows are late only
    because their folder arrived out of order. It can resume once that file is fixed or removed.
    """
    landing = site.source
    metadata_dir = site.warehouse.meta / "gates" / job.name

    def process_new_files(files_df: DataFrame, batch_number: int) -> None:
        if job.needs_order:
            for feed in job.feeds:
                feed_files_df = files_df.filter(col("source") == feed.name)
                _validate_arrival_order(
                    landing, feed, feed_files_df, metadata_dir / feed.name, batch_number
                )
        files_per_day = dict(files_df.groupBy("folder_date").count().collect())
        for days in _batch_days(files_per_day, site.max_files_per_batch):
            await_all(job.start(replace(site, interval=None, folders=days)))

    arrivals_df = union_feeds(
        {feed: landing.file_names(feed) for feed in job.feeds}, lambda df: df
    )
    return site.start(
        arrivals_df.writeStream.foreachBatch(process_new_files), metadata_dir / "stream"
    )


def _batch_days(
    files_per_day: Mapping[date, int], max_files: int | None
) -> Iterator[tuple[date, ...]]:
    """Yield sorted days in batches of up to `max_files` files. A larger day gets its own batch."""
    days, total_files = (), 0
    for day, file_count in sorted(files_per_day.items()):
        if days and max_files and total_files + file_count > max_files:
            yield days
            days, total_files = (), 0
        days = (*days, day)
        total_files = total_files + file_count
    if days:
        yield days


def _validate_arrival_order(
    landing: Landing,
    feed: Feed,
    files_df: DataFrame,
    marker_dir: Folder,
    batch_number: int,
) -> None:
    """Raise `OutOfOrderError` if new files contain on-time rows for a day behind the watermark.

    `marker_dir` has a marker for each folder date that was once the latest, recording the number of
    the batch it arrived in.
    """
    folder_dates = {
        day for (day,) in files_df.select("folder_date").distinct().collect()
    }
    marker_names = (marker.name for marker in reversed(marker_dir.glob("[0-9]*")))
    prior_markers = (
        name for name in marker_names if int(marker_dir.read_note(name)) < batch_number
    )
    latest_date = next(map(date.fromisoformat, prior_markers), date.min)
    if out_of_order_dates := {day for day in folder_dates if day < latest_date}:
        is_behind_watermark = days_before(
            latest_date - timedelta(days=MAX_LAG_DAYS)
        ).holds_timestamp()
        path_rows = (
            files_df.filter(col("folder_date") < latest_date).select("path").collect()
        )
        out_of_order_df = landing.read_paths(feed, [path for (path,) in path_rows])
        if not out_of_order_df.filter(is_on_time() & is_behind_watermark).isEmpty():
            raise OutOfOrderError(
                f"{feed.name}: files for {min(out_of_order_dates)} came after those for {latest_date}."
            )
    if folder_dates and max(folder_dates) > latest_date:
        marker_dir.add_note(max(folder_dates).isoformat(), str(batch_number))
