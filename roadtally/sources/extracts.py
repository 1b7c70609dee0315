"""Read a data directory with one Parquet file or directory per table, named `<table>.parquet`.

Warehouses use the same layout, so every report can run on either a warehouse or an extract.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from roadtally.session import map_concurrently
from roadtally.sources.file_streams import read_parquet_stream
from roadtally.sources.files import Folder
from roadtally.sources.footers import validate_file_schemas
from roadtally.sources.schemas import Feed, TableSpec, require_columns
from roadtally.sources.warehouse import Warehouse


def read_table(
    spark: SparkSession, data_dir: str, table: Feed | TableSpec
) -> DataFrame:
    """Read a table's declared columns, raising `SchemaError` if any file lacks or mistypes one.

    For warehouse tables, an interrupted commit is read as if it had completed.
    """
    location = Folder(spark, data_dir) / f"{table.name}.parquet"
    warehouse_table = Warehouse(spark, data_dir).existing_table(table.name)
    df = warehouse_table.read() if warehouse_table else _read_parquet(location, table)
    require_columns(df.schema, table.schema, location.path)
    if not location.is_file():
        validate_file_schemas(df, table.schema)
    return df.selectExpr(*table.schema.names)


def _read_parquet(location: Folder, table: Feed | TableSpec) -> DataFrame:
    try:
        return location.spark.read.parquet(location.path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # The table exists but has no files yet.
        return location.spark.read.schema(table.schema).parquet(location.path)


def read_tables(
    spark: SparkSession, data_dir: str, *tables: Feed | TableSpec
) -> list[DataFrame]:
    """Read several tables concurrently and return them in the order given."""
    return map_concurrently(
        spark, lambda table: read_table(spark, data_dir, table), tables
    )


def read_feeds(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed]
) -> dict[Feed, DataFrame]:
    """Read several feeds into a dict keyed by feed, for plans that process them uniformly."""
    feeds = list(feeds)
    return dict(zip(feeds, read_tables(spark, data_dir, *feeds)))


@dataclass(frozen=True)
class DataFolder:
    """A streaming source over a data directory, for queries that accept rows in any order."""

    spark: SparkSession
    path: str

    def stream(
        self,
        feed: Feed,
        max_files_per_batch: int | None = None,
        max_split_bytes: int | None = None,
    ) -> DataFrame:
        """Read the feed as a stream. A missing or wrongly typed column raises `SchemaError`."""
        schema = read_table(self.spark, self.path, feed).schema
        location = Folder(self.spark, self.path) / f"{feed.name}.parquet"
        # A file stream requires a directory or a glob, so match a single file with a glob.
        path = (
            f"{self.path}/{{{location.name}}}" if location.is_file() else location.path
        )
        stream_df = read_parquet_stream(
            self.spark, path, schema, max_files_per_batch, max_split_bytes
        )
        return stream_df.select(*feed.schema.names)
