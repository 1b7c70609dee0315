"""Validate each Parquet file of a table against the declared schema, reading only its footer.

Spark accepts mismatches silently: it fills missing columns with nulls, widens integers to
doubles, and reads timezone-aware timestamps as timezone-naive.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType, TimestampType

from roadtally.session import map_concurrently, create_small_df
from roadtally.sources.files import Folder
from roadtally.sources.schemas import TEXT, columns, require_columns

_FILES_SCHEMA = columns(file=TEXT)
_FILES_PER_TASK = 200

# A Parquet file starts and ends with these magic bytes. The 4-byte footer length precedes the last.
_PARQUET_MAGIC = b"PAR1"


def validate_file_schemas(df: DataFrame, expected_schema: StructType) -> None:
    """Raise `SchemaError` if any input file of `df` has a missing column or a type mismatch.

    A single job reads all footers on the executors. Only files that fail this check, because of a
    mismatch or a file system that Arrow cannot open, are rechecked through Hadoop.
    """
    spark, files = df.sparkSession, df.inputFiles()
    if not files:
        return

    def to_spark_schema(file: str, arrow_schema: pa.Schema) -> StructType:
        schema = StructType(
            [field for field in expected_schema if f"/{field.name}=" in file]
        )
        for field in arrow_schema:
            if field.name in expected_schema.names and field.name not in schema.names:
                # Arrow reads legacy INT96 timestamps, timezone-aware in Spark, as nanoseconds.
                is_legacy = field.type == pa.timestamp("ns")
                spark_type = from_arrow_type(field.type, prefer_timestamp_ntz=True)
                schema.add(field.name, TimestampType() if is_legacy else spark_type)
        return schema

    def find_suspect_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        get_file_system = cache(FileSystem.from_uri)

        def is_suspect(file: str) -> bool:
            scheme, host, path, *_ = urlsplit(file)
            try:
                fs, root = get_file_system(f"{scheme.replace('s3a', 's3')}://{host}/")
                arrow_schema = pq.read_schema(
                    root.rstrip("/") + unquote(path), filesystem=fs
                )
            except (OSError, pa.ArrowException):
                return True
            return set(to_spark_schema(file, arrow_schema)) != set(expected_schema)

        for batch in batches:
            yield batch.filter([is_suspect(file) for file in batch["file"].to_pylist()])

    def validate_file(file: str) -> None:
        source = Folder(spark, unquote(file))
        footer_size = int.from_bytes(source.last_bytes(8)[:4], "little")
        arrow_schema = pq.read_schema(
            pa.BufferReader(_PARQUET_MAGIC + source.last_bytes(footer_size + 8))
        )
        require_columns(
            to_spark_schema(file, arrow_schema), expected_schema, source.path
        )

    files_df = create_small_df(spark, zip(files), _FILES_SCHEMA).coalesce(
        len(files) // _FILES_PER_TASK + 1
    )
    suspect_files = sorted(
        file
        for (file,) in files_df.mapInArrow(find_suspect_files, _FILES_SCHEMA).collect()
    )
    for start in range(0, len(suspect_files), _FILES_PER_TASK):
        map_concurrently(
            spark, validate_file, suspect_files[start : start + _FILES_PER_TASK]
        )
