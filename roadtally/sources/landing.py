"""The landing zone: Parquet files under `<prefix>/year=YYYY/month=MM/day=DD`, by arrival date."""

from __future__ import annotations

from collections.abc import Container, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, date_format, lit, make_date, regexp_extract
from pyspark.sql.types import IntegerType, StructField, StructType

from roadtally.functions.clock import ALL_TIME, Period
from roadtally.session import SMALL_PARTITION_SETTINGS, session_defaults
from roadtally.sources.file_streams import read_parquet_stream
from roadtally.sources.files import Folder
from roadtally.sources.footers import validate_file_schemas
from roadtally.sources.schemas import ALL_FEEDS, Feed, require_columns

# The partition columns, in path order, and the zero-padded date format of each.
PATH_PARTS = {"year": "yyyy", "month": "MM", "day": "dd"}

# By default a stream silently skips files that are a week older than the newest one it has seen.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def day_folder_path(feed: Feed) -> Column:
    """Return the partition path for a row's `folder_date`, relative to the landing zone."""
    pattern = "".join(f"'/{part}='{fmt}" for part, fmt in PATH_PARTS.items())
    return concat(lit(feed.prefix), date_format("folder_date", pattern))


class Landing:
    """Reads and writes the daily partitions under `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)

    def write(self, feed: Feed, df: DataFrame) -> None:
        """Write `df` partitioned by `folder_date`, overwriting only the affected partitions."""
        require_columns(df.schema, feed.schema, feed.name)
        partition_cols = (
            date_format("folder_date", fmt).alias(p) for p, fmt in PATH_PARTS.items()
        )
        output_df = df.hint("rebalance", "folder_date").select(
            *feed.payload.names, *partition_cols
        )
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        base = self.root / feed.prefix
        base.create()
        with session_defaults(self.spark, SMALL_PARTITION_SETTINGS):
            writer.partitionBy(*PATH_PARTS).parquet(base.path)

    def folder_days(
        self, feed: Feed, arrival_dates: Container[date] = ALL_TIME
    ) -> set[date]:
        """Return the dates in `arrival_dates` that have a partition."""
        return set(map(_parse_folder_date, self._folders(feed, arrival_dates)))

    def read(self, feed: Feed, arrival_dates: Container[date] = ALL_TIME) -> DataFrame:
        """Read the partitions for `arrival_dates` without listing files in other partitions.

        A missing partition yields no rows. A missing landing zone raises an error, because a job
        given the wrong path would otherwise overwrite existing data with an empty result.
        """
        folders = self._folders(feed, arrival_dates)
        if not folders and not any(
            (self.root / other.prefix).exists() for other in ALL_FEEDS
        ):
            raise FileNotFoundError(f"There is no landing area at {self.root.path}.")
        return self.read_paths(feed, [folder.path for folder in folders])

    def read_paths(self, feed: Feed, paths: Sequence[str]) -> DataFrame:
        """Read the given files or partitions. Raise `SchemaError` on a mismatch in any file."""
        reader = self.spark.read.schema(_schema_with_path(feed))
        if paths:
            reader = reader.option("basePath", (self.root / feed.prefix).path)
        df = reader.parquet(*paths)
        validate_file_schemas(df, feed.payload)
        return _with_folder_date(feed, df)

    def stream(
        self,
        feed: Feed,
        max_files_per_batch: int | None = None,
        days: Iterable[date] = (),
        max_split_bytes: int | None = None,
    ) -> DataFrame:
        """Stream the feed, optionally limited to `days`. Only existing files are validated."""
        base, days = self.root / feed.prefix, set(days)
        base.create()
        self.read(feed, days or ALL_TIME)
        day_globs = ",".join(_partition_glob(Period.day(day)) for day in sorted(days))
        path = f"{base.path}/{{{day_globs}}}" if days else base.path
        schema = _schema_with_path(feed)
        options = {"basePath": base.path, **_MAX_FILE_AGE_OPTIONS}
        df = read_parquet_stream(
            self.spark, path, schema, max_files_per_batch, max_split_bytes, **options
        )
        return _with_folder_date(feed, df)

    def file_names(self, feed: Feed) -> DataFrame:
        """Stream the `path` and `folder_date` of the feed's files without opening them."""
        folders = self.root / feed.prefix / _partition_glob(ALL_TIME)
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_LISTING_SCHEMA)
        date_parts = (
            regexp_extract("path", rf".*/{part}=(\d+)/", 1) for part in PATH_PARTS
        )
        files_df = reader.options(
            recursiveFileLookup=True, **_MAX_FILE_AGE_OPTIONS
        ).load(folders.path)
        return files_df.select("path", make_date(*date_parts).alias("folder_date"))

    def _folders(self, feed: Feed, arrival_dates: Container[date]) -> list[Folder]:
        candidates = (self.root / feed.prefix).glob(_partition_glob(arrival_dates))
        return [
            folder
            for folder in candidates
            if _parse_folder_date(folder) in arrival_dates
        ]


def _partition_glob(days: Container[date]) -> str:
    first, last = (days.first, days.last) if isinstance(days, Period) else (None, None)
    if not (first and last and last in Period.month(first)):
        return "year=*/month=*/day=*"
    day = f"{first.day:02}" if first == last else "*"
    return f"year={first.year:04}/month={first.month:02}/day={day}"


def _parse_folder_date(folder: Folder) -> date:
    return date(
        *(int(segment.partition("=")[2]) for segment in folder.path.split("/")[-3:])
    )


def _schema_with_path(feed: Feed) -> StructType:
    return StructType(
        [*feed.payload, *(StructField(part, IntegerType()) for part in PATH_PARTS)]
    )


def _with_folder_date(feed: Feed, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *feed.payload.names, "make_date(year, month, day) AS folder_date"
    )
