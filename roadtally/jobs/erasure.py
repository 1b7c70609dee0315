"""Erase the telemetry, scores and habits of vehicles that have left the fleet.

Active vehicles are identified from recent telemetry alone, which is never erased. A retry after an
interrupted run therefore retains the same vehicles without needing a log of erased ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    octet_length,
    struct,
)

from roadtally.functions.identity import canonical_vehicle_id
from roadtally.operators.reshape import union_by_name
from roadtally.operators.skew import salted_join
from roadtally.session import map_concurrently, materialise
from roadtally.sources.schemas import ALL_FEEDS, HABITS, SCORES
from roadtally.sources.warehouse import Table, Warehouse

INACTIVITY_DAYS = 30

ERASED_TABLES = (*ALL_FEEDS, SCORES, HABITS)

# Broadcast threshold for inactive vehicle ids. Each row is estimated as its id plus 32 bytes.
_BROADCAST_BYTES = 2**26


class StagedDataRemainsError(RuntimeError):
    """Table erasure succeeded, but staging data from a failed run still holds erased vehicles."""


def erase_departed(
    warehouse: Warehouse,
    run_date: date,
    silent_days: int = INACTIVITY_DAYS,
    allow_all: bool = False,
) -> DataFrame:
    """Erase every vehicle with no telemetry received since `silent_days` before `run_date`.

    Vehicles are matched by canonical id, and rows without one are retained. Only date partitions
    containing an inactive vehicle are rewritten, atomically per table, and their old files are
    deleted. Returns `erased_rows` for each `source` and `slice_date` that had rows.

    If no vehicle is active, a wrong date or stalled loads are the likely cause, so nothing is
    erased unless `allow_all` is set.

    This job does not delete staging data left by failed runs. If it contains an inactive vehicle,
    `StagedDataRemainsError` is raised with the directories after the tables have been rewritten.
    """
    if silent_days < 0:
        raise ValueError("The days of silence cannot be negative.")
    tables = _get_erasure_tables(warehouse)
    map_concurrently(warehouse.spark, Table.prepare_for_change, tables)
    row_counts_df = materialise(
        union_by_name(map_concurrently(warehouse.spark, _count_rows_by_vehicle, tables))
    )
    is_telemetry = col("source").isin([feed.name for feed in ALL_FEEDS])
    is_recent = is_telemetry & (
        col("slice_date") >= run_date - timedelta(days=silent_days)
    )
    active_ids_df = (
        row_counts_df.filter(is_recent).select("vehicle").dropna().distinct()
    )
    if not allow_all and active_ids_df.isEmpty():
        raise ValueError(
            f"No vehicle has reported in the {silent_days} days before {run_date}."
        )
    inactive_counts_df = materialise(
        _filter_inactive_vehicles(row_counts_df, active_ids_df)
    )
    inactive_ids_df = materialise(inactive_counts_df.select("vehicle").distinct())
    (estimated_bytes,) = inactive_ids_df.select(
        F.sum(octet_length("vehicle") + 32)
    ).first()
    partitions_by_table = dict(
        inactive_counts_df.groupBy("source").agg(collect_set(struct("day"))).collect()
    )

    def drop_inactive_vehicles(df: DataFrame) -> DataFrame:
        df = df.withColumn("vehicle", canonical_vehicle_id())
        if estimated_bytes <= _BROADCAST_BYTES:
            return df.join(broadcast(inactive_ids_df), "vehicle", "left_anti")
        return salted_join(df, inactive_ids_df, ["vehicle"], "left_anti")

    def rewrite_partitions(table: Table) -> None:
        table.rewrite(
            drop_inactive_vehicles,
            [day for (day,) in partitions_by_table[table.spec.name]],
        )

    map_concurrently(
        warehouse.spark,
        rewrite_partitions,
        [table for table in tables if table.spec.name in partitions_by_table],
    )
    _check_no_staged_copies(tables, active_ids_df)
    zero_counts_df = row_counts_df.select("source", "slice_date", lit(0).alias("rows"))
    grouped_counts = union_by_name([zero_counts_df, inactive_counts_df]).groupBy(
        "source", "slice_date"
    )
    return grouped_counts.agg(F.sum("rows").alias("erased_rows"))


def summarise_remaining_partitions(warehouse: Warehouse) -> DataFrame:
    """Count rows (`kept_rows`) and distinct ids (`kept_ids`) per `source` and `slice_date`."""
    df = union_by_name(
        table.read().select(*_partition_key_columns(table), "vehicle_id")
        for table in _get_erasure_tables(warehouse)
    )
    return df.groupBy("source", "slice_date").agg(
        count("*").alias("kept_rows"), count_distinct("vehicle_id").alias("kept_ids")
    )


def _get_erasure_tables(warehouse: Warehouse) -> list[Table]:
    tables = {spec.name: warehouse.existing_table(spec.name) for spec in ERASED_TABLES}
    if missing := [name for name, table in tables.items() if table is None]:
        raise FileNotFoundError(
            f"{warehouse.root.path} has no table {', '.join(missing)}."
        )
    return list(tables.values())


def _partition_key_columns(table: Table) -> list[Column]:
    is_feed = "folder_date" in table.spec.schema.names
    slice_date = col("folder_date" if is_feed else table.spec.partition_by[0])
    return [lit(table.spec.name).alias("source"), slice_date.alias("slice_date")]


def _count_rows_by_vehicle(table: Table) -> DataFrame:
    """Count rows per `slice_date`, partition `day` and id, with the canonical id as `vehicle`."""
    partition_date = col(table.spec.partition_by[0]).alias("day")
    counts_df = (
        table.read()
        .groupBy(*_partition_key_columns(table), partition_date, "vehicle_id")
        .agg(count("*").alias("rows"))
    )
    return counts_df.withColumn("vehicle", canonical_vehicle_id()).drop("vehicle_id")


def _filter_inactive_vehicles(df: DataFrame, active_ids_df: DataFrame) -> DataFrame:
    return df.filter("vehicle IS NOT NULL").join(active_ids_df, "vehicle", "left_anti")


def _check_no_staged_copies(tables: Sequence[Table], active_ids_df: DataFrame) -> None:
    reader = active_ids_df.sparkSession.read.schema("vehicle_id string")
    affected_paths = []
    for staging_dir in (
        staging_dir for table in tables for staging_dir in table.leftover_stages()
    ):
        ids_df = reader.parquet(staging_dir.path, recursiveFileLookup=True).distinct()
        if not _filter_inactive_vehicles(
            ids_df.select(canonical_vehicle_id().alias("vehicle")), active_ids_df
        ).isEmpty():
            affected_paths.append(staging_dir.path)
    if affected_paths:
        raise StagedDataRemainsError(
            f"Delete these leftovers of failed runs: {', '.join(affected_paths)}"
        )
