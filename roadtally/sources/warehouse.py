"""Warehouse tables: plain date-partitioned Parquet that any Spark session can read.

Data is replaced only through Spark's overwrite mode, and only in directories that the warehouse
created as tables. Concurrent writes to a table are not supported.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Container, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, when
from pyspark.sql.types import StructType

from roadtally.functions.clock import ALL_TIME, Period
from roadtally.session import (
    SMALL_PARTITION_SETTINGS,
    map_concurrently,
    new_workspace,
    session_defaults,
)
from roadtally.sources.files import Folder
from roadtally.sources.schemas import SchemaError, TableSpec, require_columns

log = logging.getLogger(__name__)

# A staged change is committed once this marker, holding its id and days, exists next to its data.
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"

# The streaming file sink's commit log. Spark uses it only when reading from the table root.
_STREAM_METADATA_DIR = "_spark_metadata"


class Warehouse:
    """A directory of tables, with their definitions and other metadata stored under `_meta`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.meta = self.root / "_meta"

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared directory."""
        root = new_workspace(spark)
        log.info("Using the temporary warehouse %s.", root)
        return cls(spark, root)

    def table(self, spec: TableSpec) -> Table:
        """Open a table, creating it from `spec` if it does not exist."""
        data_dir = self.root / f"{spec.name}.parquet"
        meta_dir = self.meta / "tables" / spec.name
        declared = json.dumps(
            {"columns": spec.schema.simpleString(), "folders": spec.partition_by}
        )
        stored = meta_dir.read_note("definition.json")
        if stored is None:
            if data_dir.exists():
                raise FileExistsError(
                    f"{data_dir.path} exists but is not a table of this warehouse."
                )
            meta_dir.add_note("definition.json", declared)
        elif stored != declared:
            raise SchemaError(
                f"{data_dir.path} was created as {stored}, not as {declared}."
            )
        data_dir.create()
        return Table(spec, data_dir, meta_dir)

    def existing_table(self, name: str) -> Table | None:
        """Open a table for reading using its stored definition, or return None if it is missing."""
        meta_dir = self.meta / "tables" / name
        if (stored := meta_dir.read_note("definition.json")) is None:
            return None
        definition = json.loads(stored)
        schema = StructType.fromDDL(definition["columns"])
        spec = TableSpec(name, schema, tuple(definition["folders"]))
        return Table(spec, self.root / f"{name}.parquet", meta_dir)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table `name` with `df` and read it back."""
        table = self.table(TableSpec(name, df.schema))
        table.overwrite(df)
        return table.read()


@dataclass(frozen=True)
class _StagedWrite:
    """Staged replacement data for some date partitions, or for a whole unpartitioned table."""

    stage: Folder
    change_id: str | None
    days: list[date | None]


class Table:
    """A Parquet table whose writes can be retried after a failure with the same result.

    A table's *days* are the values of its first partition column. In a list of days, None
    represents the null partition.
    """

    def __init__(self, spec: TableSpec, folder: Folder, meta: Folder) -> None:
        self.spark = folder.spark
        self.spec = spec
        self.folder = folder
        self.meta = meta
        self._staging = meta / "staging"
        self._applied = meta / "applied"
        self._day_column = next(iter(spec.partition_by), None)

    def read(self, days: Container[date] | None = None) -> DataFrame:
        """Read the whole table or only `days`, including committed but unpublished changes."""
        if days is not None and (self.folder / _STREAM_METADATA_DIR).exists():
            return self._scan(None).filter(self._on(self._stored_days(days)))
        df = self._scan(None if days is None else self._day_folders(days))
        for change in self._unfinished_changes():
            staged_df = self._staged_rows(change.stage)
            if not self._day_column:
                return staged_df
            selected_days = [day for day in change.days if days is None or day in days]
            df = df.filter(~self._on(change.days)).unionByName(
                staged_df.filter(self._on(selected_days))
            )
        return df

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self.prepare_for_change()
        self._write(self._by_folder(df), mode="static")

    def replace(self, df: DataFrame, **filters: Container[date]) -> None:
        """Overwrite the partitions present in `df` and truncate any others matching `filters`.

        `filters` maps partition columns to dates, as in `replace(df, analysis_date=period)`. A
        partition matches if it satisfies any one filter.
        """
        if not set(filters) <= set(self.spec.partition_by):
            raise ValueError(
                f"{self.spec.name} can be sliced by {self.spec.partition_by} only."
            )
        self.prepare_for_change()
        self._replace(self._by_folder(df), filters)

    def clear(self, **filters: Container[date]) -> None:
        """Truncate the partitions matching `filters`. See `replace` for the filter format."""
        self.replace(self._scan([]), **filters)

    def prepare_for_change(self) -> None:
        """Publish pending committed changes. Raise if the table is a streaming file sink."""
        if (self.folder / _STREAM_METADATA_DIR).exists():
            raise ValueError(
                f"{self.spec.name} can only be changed by the stream that fills it."
            )
        for change in self._unfinished_changes():
            self._publish(change)

    def change_ids(self) -> set[str]:
        """Return the ids of all committed rewrites, published or not."""
        pending_ids = {change.change_id for change in self._unfinished_changes()} - {
            None
        }
        return pending_ids | {marker.name for marker in self._applied.glob("[^_]*")}

    def leftover_stages(self) -> list[Folder]:
        """Return the staging directories left by failed runs."""
        return self._staging.glob("*")

    def scratch(self) -> AbstractContextManager[Folder]:
        """Create a temporary staging directory for files that `adopt` can move into the table."""
        return self._staging.scratch()

    def adopt(self, source_dir: Folder) -> None:
        """Move files with the table's schema into the partition that ends `source_dir`'s path."""
        segments = source_dir.path.split("/")
        partition = segments[len(segments) - len(self.spec.partition_by) :]
        source_dir.move_into(self.folder / "/".join(partition))

    def days_of(self, column: str, days: Container[date]) -> set[date]:
        """Return the dates in `days` that have a partition directory for `column`."""
        return {
            self._days_in(folder)[column]
            for folder in self._partitions_within({column: days})
        }

    def upsert(self, df: DataFrame) -> int:
        """Upsert `df` on the table's key and return the number of incoming rows.

        Only days with incoming rows are rewritten, so empty input is a no-op. The merged data is
        fully staged before the table is modified. A failure before the commit changes nothing;
        after the commit, the next write completes the upsert.
        """
        self.prepare_for_change()
        with self._staging.scratch() as staging_dir:
            self._stage(df, staging_dir)
            incoming_df = self._staged_rows(staging_dir)
            counts = self._count_unique_rows(incoming_df)
            if counts:
                affected_paths = self._day_folders(counts)
                if affected_paths != []:
                    unchanged_df = self._scan(affected_paths).join(
                        incoming_df, list(self.spec.key), "left_anti"
                    )
                    self._stage(unchanged_df, staging_dir)
                self._commit(staging_dir, counts if self._day_column else [])
        return sum(counts.values())

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        days: Container[date] = ALL_TIME,
        change_id: str | None = None,
    ) -> None:
        """Atomically replace the rows for `days` with the result of applying `transform` to them.

        Each `change_id` is applied only once, which makes retries idempotent.
        """
        self.prepare_for_change()
        if change_id and (self._applied / change_id).exists():
            return
        with self._staging.scratch() as staging_dir:
            self._stage(transform(self.read(days)), staging_dir)
            affected_days = set()
            if self._day_column:
                staged_days = (
                    self._staged_rows(staging_dir)
                    .select(self._day_column)
                    .distinct()
                    .collect()
                )
                affected_days = {day for (day,) in staged_days} | set(
                    self._stored_days(days)
                )
                if not all(day in days for day in affected_days):
                    raise ValueError(
                        f"{self.spec.name}: the new rows lie outside {days}."
                    )
            self._commit(staging_dir, affected_days, change_id)

    def _count_unique_rows(self, df: DataFrame) -> dict[date | None, int]:
        """Count rows per day, raising `ValueError` on duplicate or null keys."""
        key = self.spec.key
        day = F.col(self._day_column) if self._day_column else lit(None)
        counts = df.groupBy(day).agg(count("*"), count_distinct(*key)).collect()
        if any(row_count != key_count for _, row_count, key_count in counts):
            raise ValueError(
                f"{self.spec.name}: an upsert needs a unique, non-null key {key}."
            )
        return {day: row_count for day, row_count, _ in counts}

    def _stage(self, df: DataFrame, staging_dir: Folder) -> None:
        self._declared(df).write.mode("append").parquet((staging_dir / "rows").path)

    def _staged_rows(self, staging_dir: Folder) -> DataFrame:
        return self.spark.read.schema(self.spec.schema).parquet(
            (staging_dir / "rows").path
        )

    def _commit(
        self, staging_dir: Folder, days: Iterable[date], change_id: str | None = None
    ) -> None:
        change = _StagedWrite(staging_dir, change_id, sorted(days, key=str))
        manifest = {"id": change.change_id, "days": change.days}
        staging_dir.add_note(_READY, json.dumps(manifest, default=str))
        self._publish(change)

    def _publish(self, change: _StagedWrite) -> None:
        filters = {self._day_column: change.days} if self._day_column else {}
        self._replace(self._by_folder(self._staged_rows(change.stage)), filters)
        marker = self._receipt(change)
        marker.parent.add_note(marker.name)

    def _receipt(self, change: _StagedWrite) -> Folder:
        """Return the publish marker's path. Without an id, it is deleted with the staged data."""
        return (
            self._applied / change.change_id
            if change.change_id
            else change.stage / _PUBLISHED
        )

    def _unfinished_changes(self) -> list[_StagedWrite]:
        changes = []
        for marker in self._staging.glob(f"*/{_READY}"):
            manifest = json.loads(marker.parent.read_note(_READY))
            days = [day and date.fromisoformat(day) for day in manifest["days"]]
            changes.append(_StagedWrite(marker.parent, manifest["id"], days))
        return [change for change in changes if not self._receipt(change).exists()]

    def _replace(self, df: DataFrame, filters: Mapping[str, Container[date]]) -> None:
        # Dynamic overwrite skips partitions with no new rows. A surviving old file identifies them.
        sample_files = [
            partition.any_data_file() for partition in self._partitions_within(filters)
        ]
        self._write(df, mode="dynamic")
        stale_partitions = [
            file.parent for file in sample_files if file and file.exists()
        ]
        map_concurrently(self.spark, self._empty, stale_partitions)

    def _empty(self, partition: Folder) -> None:
        empty_df = self._scan([]).drop(*self.spec.partition_by)
        empty_df.write.mode("overwrite").parquet(partition.path)

    def _scan(self, partition_paths: Sequence[str] | None) -> DataFrame:
        """Read the given partitions, or the whole table if `partition_paths` is None."""
        reader = self.spark.read.schema(self.spec.schema)
        if partition_paths:
            reader = reader.option("basePath", self.folder.path)
        paths = [self.folder.path] if partition_paths is None else partition_paths
        return reader.parquet(*paths).selectExpr(*self.spec.schema.names)

    def _on(self, days: Sequence[date | None]) -> Column:
        day_col = F.col(self._day_column)
        return when(day_col.isNull(), None in days).otherwise(
            day_col.isin([d for d in days if d])
        )

    def _stored_days(self, days: Container[date]) -> list[date | None]:
        return [
            _parse_partition_date(path.rpartition("/")[2])
            for path in self._day_folders(days)
        ]

    def _day_folders(self, days: Container[date]) -> list[str] | None:
        if not self._day_column:
            return None
        names = (folder.name for folder in self.folder.glob(f"{self._day_column}=*"))
        return [
            f"{self.folder.path}/{name}"
            for name in names
            if _parse_partition_date(name) in days
        ]

    def _partitions_within(
        self, filters: Mapping[str, Container[date]]
    ) -> list[Folder]:
        """List partitions matching any filter, narrowing each glob by the common date prefix."""
        matches = {}
        for column, days in filters.items():
            prefixes = {column: _common_date_prefix(days)}
            patterns = (
                f"{col}={prefixes.get(col, '')}*" for col in self.spec.partition_by
            )
            for partition in self.folder.glob("/".join(patterns)):
                if self._days_in(partition)[column] in days:
                    matches[partition.path] = partition
        return list(matches.values())

    def _days_in(self, partition: Folder) -> dict[str, date | None]:
        cols = self.spec.partition_by
        return dict(
            zip(
                cols,
                map(_parse_partition_date, partition.path.split("/")[-len(cols) :]),
            )
        )

    def _declared(self, df: DataFrame) -> DataFrame:
        require_columns(df.schema, self.spec.schema, self.spec.name)
        return df.selectExpr(*self.spec.schema.names)

    def _by_folder(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition columns. Unlike `repartition`, this splits skewed partitions."""
        return (
            df.hint("rebalance", *self.spec.partition_by)
            if self.spec.partition_by
            else df
        )

    def _write(self, df: DataFrame, mode: str) -> None:
        writer = (
            self._declared(df)
            .write.mode("overwrite")
            .partitionBy(*self.spec.partition_by)
        )
        with session_defaults(
            self.spark, SMALL_PARTITION_SETTINGS if self.spec.partition_by else {}
        ):
            writer.option("partitionOverwriteMode", mode).parquet(self.folder.path)


def _common_date_prefix(days: Container[date]) -> str:
    is_bounded = isinstance(days, Period) and days.first and days.last
    return commonprefix([str(days.first), str(days.last)]) if is_bounded else ""


def _parse_partition_date(folder_name: str) -> date | None:
    """Parse the date from a name like `day=2024-01-20`. Return None for the null partition."""
    try:
        return date.fromisoformat(folder_name.partition("=")[2])
    except ValueError:
        return None
