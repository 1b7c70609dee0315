"""Stream Parquet files with limits on micro-batch size and input split size."""

from __future__ import annotations

import re
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadtally.session import unique_column_name

_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
    max_split_bytes: int | None = None,
    **options: str,
) -> DataFrame:
    """Read the Parquet files at `path` as a stream in `spark`, without changing its configuration.

    Each task reads up to about `max_split_bytes`, or one row group if that is larger.
    """
    if max_files_per_batch:
        options["maxFilesPerTrigger"] = str(max_files_per_batch)
    # No reader option sets the split size. Each micro-batch takes it from the session that created
    # the source, not the clone made at query start, so the source needs a separate session.
    reader_session = (
        _session_with_split_limit(spark, max_split_bytes) if max_split_bytes else spark
    )
    stream_df = (
        reader_session.readStream.schema(schema).options(**options).parquet(path)
    )
    return (
        stream_df if reader_session is spark else _rebind_to_session(spark, stream_df)
    )


def _session_with_split_limit(spark: SparkSession, max_bytes: int) -> SparkSession:
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Spark rejects changes to application-wide configs, which sessions share anyway.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    session.conf.set(
        _MAX_PARTITION_BYTES_CONF,
        min(max_bytes, _parse_byte_size(spark.conf.get(_MAX_PARTITION_BYTES_CONF))),
    )
    return session


def _parse_byte_size(size: str) -> int:
    """Parse a size string such as `134217728b`, `16m` or `1GB` into a number of bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _rebind_to_session(spark: SparkSession, stream_df: DataFrame) -> DataFrame:
    """Rebind another session's stream to `spark`, exposing it to its listeners and `streams`."""
    view_name = unique_column_name()
    database = spark.conf.get("spark.sql.globalTempDatabase")
    stream_df.createGlobalTempView(view_name)
    try:
        return spark.readStream.table(f"{database}.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)
