"""Shared streaming infrastructure: sources, sinks, triggers and the lateness threshold."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import timestamp_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadtally.functions.clock import arrival_lag_days, epoch_micros
from roadtally.functions.filters import has_vehicle_and_timestamp
from roadtally.session import session_defaults
from roadtally.sources.extracts import DataFolder
from roadtally.sources.files import Folder
from roadtally.sources.landing import Landing
from roadtally.sources.schemas import Feed
from roadtally.sources.warehouse import Table, Warehouse

# Streams with bounded state only process rows that arrive within this many days of the event date.
MAX_LAG_DAYS = 7

# Applied unless already set on the Spark session.
_STREAM_DEFAULTS = {
    # State grows with fleet size, so store it on disk and checkpoint it incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No output waits for the watermark, so state eviction can wait for the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class OutOfOrderError(RuntimeError):
    """Raised when a folder with on-time rows arrives after the watermark has passed their date."""


def is_on_time() -> Column:
    """Return a predicate for rows with a vehicle ID that arrived 0-7 days after the event date."""
    return has_vehicle_and_timestamp() & arrival_lag_days().between(0, MAX_LAG_DAYS)


@dataclass(frozen=True)
class StreamSite:
    """The file source, output warehouse and trigger settings for streaming queries.

    With an `interval` such as "10 minutes", queries run until stopped. Without one, they process
    the available files and terminate. In both cases they resume from a checkpoint stored with
    their output table. `folders` restricts a run to the given landing dates.
    """

    source: Landing | DataFolder
    warehouse: Warehouse
    interval: str | None = None
    max_files_per_batch: int | None = None
    folders: tuple[date, ...] = ()

    def all_rows(self, feed: Feed, max_split_bytes: int | None = None) -> DataFrame:
        """Read the feed as a stream, with at most `max_files_per_batch` files per micro-batch.

        `max_split_bytes` caps the input per task, so a large batch is spread over more tasks.
        """
        return self._rows(feed, self.max_files_per_batch, max_split_bytes)

    def timely_rows(self, feed: Feed) -> DataFrame:
        """Stream the rows that have a vehicle ID and arrived 0-7 days after their event date.

        The file limit only applies when reading a single folder. Spark would batch multiple folders
        by file modification time, which may not match folder order after a bulk copy.
        `gate.start_stream` processes a backlog a few folders at a time.
        """
        max_files = self.max_files_per_batch if len(self.folders) == 1 else None
        return self._rows(feed, max_files).filter(is_on_time())

    def watermarked_rows(
        self, feed: Feed, event_time_col: str = "event_time"
    ) -> DataFrame:
        """Stream on-time rows with their timestamp in the watermarked column `event_time_col`.

        An on-time row is never dated after its folder, so a faulty device clock cannot push the
        watermark ahead. As long as folders arrive in order, a delay of one day more than the
        allowed lag drops no on-time rows.
        """
        df = self.timely_rows(feed).withColumn(
            event_time_col, timestamp_micros(epoch_micros())
        )
        return df.withWatermark(event_time_col, f"{MAX_LAG_DAYS + 1} days")

    def append(self, df: DataFrame, table: Table) -> StreamingQuery:
        """Start a query that appends `df` to a table with exactly-once semantics."""
        writer = df.select(*table.spec.schema.names).writeStream.format("parquet")
        writer = writer.partitionBy(*table.spec.partition_by).option(
            "path", table.folder.path
        )
        return self.start(writer, table.meta / "stream")

    def maintain(
        self,
        df: DataFrame,
        table: Table,
        apply_batch: Callable[[DataFrame, int], None],
        mode: str = "update",
    ) -> StreamingQuery:
        """Start a query that calls `apply_batch` with each batch's new or updated rows and number.

        `apply_batch` must be idempotent because the last batch is retried after a failure.
        """
        writer = df.writeStream.outputMode(mode).foreachBatch(apply_batch)
        return self.start(writer, table.meta / "stream")

    def upsert(self, df: DataFrame, table: Table) -> StreamingQuery:
        """Start a query that upserts the updated rows of a streaming aggregation into a table."""
        return self.maintain(df, table, lambda batch_df, _: table.upsert(batch_df))

    def start(self, writer: DataStreamWriter, checkpoint_dir: Folder) -> StreamingQuery:
        """Start a streaming query with this environment's trigger."""
        spark = self.warehouse.spark
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", checkpoint_dir.path
        )
        # State partitions are never coalesced, so default their count to the cluster's parallelism.
        num_partitions = str(spark.sparkContext.defaultParallelism)
        with session_defaults(
            spark, {**_STREAM_DEFAULTS, "spark.sql.shuffle.partitions": num_partitions}
        ):
            return writer.start()

    def _rows(
        self, feed: Feed, max_files: int | None, max_split_bytes: int | None = None
    ) -> DataFrame:
        if self.folders:
            return self.source.stream(feed, max_files, self.folders, max_split_bytes)
        return self.source.stream(feed, max_files, max_split_bytes=max_split_bytes)


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails or drops late rows, stop all and raise."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not _has_terminated(query)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _has_terminated(query: StreamingQuery) -> bool:
    is_terminated = query.awaitTermination(1)
    for progress in query.recentProgress:
        if any(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            raise OutOfOrderError(
                f"Batch {progress.batchId} dropped rows of a folder that came late."
            )
    return is_terminated
