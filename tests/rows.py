"""Helpers for building small test tables. Columns omitted from a row default to null."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from roadtally.sources.schemas import ALL_FEEDS, HABITS, SCORES, Feed, TableSpec

ALL_TABLES = (*ALL_FEEDS, SCORES, HABITS)
NAN, INF = float("nan"), float("inf")
LOCAL_OFFSET = timedelta(hours=9)


def utc(local_time: str, seconds: float = 0) -> datetime:
    """Convert a local wall-clock time to a naive UTC timestamp, offset by `seconds`."""
    return (
        datetime.fromisoformat(local_time) - LOCAL_OFFSET + timedelta(seconds=seconds)
    )


def to_local_date(timestamp: datetime) -> date:
    return (timestamp + LOCAL_OFFSET).date()


def telemetry_row(
    vehicle_id: str | None, timestamp: datetime, days_late: int = 0, **values
) -> dict:
    """Build a telemetry row that arrived `days_late` days after its local event date."""
    arrival_date = to_local_date(timestamp) + timedelta(days=days_late)
    return {
        "vehicle_id": vehicle_id,
        "timestamp": timestamp,
        "folder_date": arrival_date,
        **values,
    }


def create_arrow_table(table: Feed | TableSpec, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def create_df(
    spark: SparkSession, table: Feed | TableSpec, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), table.schema)


def create_feed_dfs(
    spark: SparkSession, rows_by_feed: Mapping[Feed, list[dict]]
) -> dict[Feed, DataFrame]:
    """Create a DataFrame for every feed. Feeds missing from `rows_by_feed` are empty."""
    return {
        feed: create_df(spark, feed, rows_by_feed.get(feed, [])) for feed in ALL_FEEDS
    }


def write_data_dir(
    data_dir: Path, rows_by_table: Mapping[Feed | TableSpec, list[dict]]
) -> str:
    """Write every table as Parquet (empty if not in `rows_by_table`) and return the directory."""
    data_dir.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            create_arrow_table(table, rows_by_table.get(table, [])),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def read_data_dir(data_dir: str) -> dict[Feed | TableSpec, list[dict]]:
    return {
        t: pq.read_table(Path(data_dir, f"{t.name}.parquet")).to_pylist()
        for t in ALL_TABLES
    }
