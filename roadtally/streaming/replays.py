"""Queries that replay a data folder through a streaming job, each in a temporary warehouse.

Streams with a lateness threshold expect folders in arrival order. Their rows are delivered
unchanged and in that order to a new landing zone, and the stream resumes from its checkpoint
after each delivery. The other streams read the data folder directly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadtally.catalog import query
from roadtally.functions.clock import ALL_TIME, Period
from roadtally.jobs.intake import export_feeds
from roadtally.operators.reshape import union_by_name
from roadtally.session import new_workspace
from roadtally.sources.extracts import DataFolder, read_feeds
from roadtally.sources.landing import Landing
from roadtally.sources.schemas import (
    ACCELERATIONS,
    COLLISIONS,
    ENGINE,
    HABITS,
    REALTIME,
    SCORES,
    WARNINGS,
    Feed,
)
from roadtally.sources.warehouse import Warehouse
from roadtally.streaming import (
    alerts,
    driving_sessions,
    fault_codes,
    ingest,
    live_scores,
)
from roadtally.streaming.site import StreamSite, await_all

DEFAULT_NUM_DELIVERIES = 2

StreamStarter = Callable[[StreamSite], list[StreamingQuery]]


def run_backfill(
    spark: SparkSession, data_dir: str, start_streams: StreamStarter
) -> Warehouse:
    """Run streams directly on the files in `data_dir` and return the output warehouse."""
    site = StreamSite(DataFolder(spark, data_dir), Warehouse.temporary(spark))
    await_all(start_streams(site))
    return site.warehouse


def replay(
    spark: SparkSession,
    data_dir: str,
    feeds: Iterable[Feed],
    start_streams: StreamStarter,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> Warehouse:
    """Replay the feeds through the streams in arrival order and return the output warehouse."""
    feed_dfs = read_feeds(spark, data_dir, feeds)
    site = StreamSite(Landing(spark, new_workspace(spark)), Warehouse.temporary(spark))
    for period in _delivery_periods(feed_dfs, deliveries):
        export_feeds(feed_dfs, site.source, period)
        await_all(start_streams(site))
    return site.warehouse


def _delivery_periods(
    feed_dfs: Mapping[Feed, DataFrame], deliveries: int
) -> list[Period]:
    folder_dates_df = union_by_name(
        df.select("folder_date") for df in feed_dfs.values()
    )
    min_date, max_date = folder_dates_df.agg(
        F.min("folder_date"), F.max("folder_date")
    ).first()
    if min_date is None:
        return [ALL_TIME]
    period_length = timedelta(days=(max_date - min_date).days // deliveries + 1)
    start_dates = (min_date + period_length * i for i in range(deliveries))
    return [
        Period(start, start + period_length - timedelta(days=1))
        for start in start_dates
    ]


@query
def stream_telemetry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream four feeds into tables partitioned by local date and return ingestion counts."""
    return ingest.ingested_days(run_backfill(spark, data_dir, ingest.start_ingest))


@query
def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sudden acceleration events that a device sends more than once."""
    warehouse = replay(spark, data_dir, [ACCELERATIONS], ingest.start_deduplication)
    return ingest.read_distinct_accelerations(warehouse)


@query
def stream_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily scores as telemetry arrives."""
    warehouse = run_backfill(spark, data_dir, live_scores.start_daily_scores)
    return warehouse.table(SCORES).read()


@query
def stream_monthly_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update month-to-date habits as telemetry arrives."""
    warehouse = run_backfill(spark, data_dir, live_scores.start_monthly_habits)
    return warehouse.table(HABITS).read()


@query
def stream_driving_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect driving sessions in the real-time feed, using a five-minute inactivity gap."""
    warehouse = replay(
        spark, data_dir, [REALTIME], driving_sessions.start_driving_sessions
    )
    return driving_sessions.driving_sessions(warehouse)


@query
def stream_acceleration_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a vehicle exceeds the daily sudden acceleration limit in a 30-minute window."""
    warehouse = replay(spark, data_dir, [ACCELERATIONS], alerts.start_burst_alerts)
    return alerts.acceleration_bursts(warehouse)


@query
def stream_collision_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming collisions to warning lights that come on within the next ten minutes."""
    warehouse = replay(
        spark, data_dir, [COLLISIONS, WARNINGS], alerts.start_collision_alerts
    )
    return alerts.collision_warnings(warehouse)


@query
def stream_new_fault_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raised and cleared fault codes from counter changes, handling out-of-order rows."""
    warehouse = replay(spark, data_dir, [ENGINE], fault_codes.start_fault_code_changes)
    return fault_codes.fault_code_changes(warehouse)
