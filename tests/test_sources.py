"""Test landing directories and warehouse tables, with a focus on failure handling."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import date_add, lit

from roadtally.functions.clock import Period
from roadtally.session import (
    CHECKPOINT_DIR_CONF,
    new_workspace,
    session_defaults,
    get_checkpoint_dir,
)
from roadtally.sources.extracts import read_table
from roadtally.sources.schemas import (
    COLLISIONS,
    DATE,
    TEXT,
    WHOLE,
    SchemaError,
    TableSpec,
    columns,
)
from tests.comparison import assert_same_rows
from tests.failures import stop_while_writing
from tests.rows import create_arrow_table, create_df, telemetry_row, utc

ONE = date(2024, 1, 1)
TWO = date(2024, 1, 2)
THREE = date(2024, 1, 3)
COUNTS = TableSpec(
    "counts", columns(id=TEXT, day=DATE, n=WHOLE), ("day",), key=("id", "day")
)
EXISTING_ROWS = [("a", ONE, 1), ("a", TWO, 2), ("b", TWO, 3)]
UPSERT_ROWS = [("a", TWO, None), ("c", THREE, 4)]
MERGED_ROWS = [("a", ONE, 1), ("b", TWO, 3), *UPSERT_ROWS]
COLLISION_ROWS = [
    telemetry_row("car", utc(f"2024-{day} 12:00"), damage=1.0)
    for day in ("01-05", "01-31", "02-01")
]


@pytest.fixture
def counts(spark):
    return lambda rows: create_df(
        spark, COUNTS, [dict(zip(COUNTS.schema.names, row)) for row in rows]
    )


@pytest.fixture
def table(warehouse, counts):
    table = warehouse.table(COUNTS)
    table.overwrite(counts(EXISTING_ROWS))
    return table


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_upsert_rewrites_only_affected_partitions(spark, table, counts):
    unaffected_files = list_data_files(f"{table.folder.path}/day={ONE}")
    for _ in range(2):
        assert table.upsert(counts(UPSERT_ROWS)) == 2
        assert_same_rows(
            spark.read.parquet(table.folder.path).select("id", "day", "n"), MERGED_ROWS
        )
    assert unaffected_files and unaffected_files <= list_data_files(table.folder.path)
    assert not list_data_files(table.meta.path) and not table.meta.glob("*/*")


def test_empty_upsert_writes_nothing(table, counts):
    files_before = list_data_files(table.folder.path)
    assert table.upsert(counts([])) == 0
    assert list_data_files(table.folder.path) == files_before


@pytest.mark.parametrize("bad_row", [("a", TWO, 9), (None, TWO, 9), ("d", None, 9)])
def test_upsert_rejects_duplicate_and_null_keys(table, counts, bad_row):
    with pytest.raises(ValueError, match="unique, non-null key"):
        table.upsert(counts([*UPSERT_ROWS, bad_row]))
    assert_same_rows(table.read(), EXISTING_ROWS)


@pytest.mark.parametrize("rows_written", [0, 1, None])
def test_interrupted_upsert_is_atomic_and_recovers_on_next_write(
    spark, table, counts, rows_written
):
    with stop_while_writing(COUNTS.name, rows_written):
        table.upsert(counts(UPSERT_ROWS))
    assert_same_rows(table.read(), MERGED_ROWS)
    assert_same_rows(table.read(Period.day(THREE)), [("c", THREE, 4)])
    table.upsert(counts([("z", ONE, 0)]))
    parquet_df = spark.read.parquet(table.folder.path).select("id", "day", "n")
    assert_same_rows(parquet_df, [*MERGED_ROWS, ("z", ONE, 0)])


def test_replace_clears_target_partitions_without_new_rows(table, counts):
    table.replace(counts([("c", THREE, 4)]), day=Period(TWO, THREE))
    assert_same_rows(table.read(), [("a", ONE, 1), ("c", THREE, 4)])


def test_interrupted_rewrite_is_applied_exactly_once(table):
    def add_one_day(df):
        return df.withColumn("day", date_add("day", 1))

    with stop_while_writing(COUNTS.name, 1):
        table.rewrite(add_one_day, Period(first=TWO), change_id="once")
    for _ in range(2):
        table.rewrite(add_one_day, Period(first=TWO), change_id="once")
        assert_same_rows(
            table.read(), [("a", ONE, 1), ("a", THREE, 2), ("b", THREE, 3)]
        )
    with pytest.raises(ValueError, match="outside"):
        table.rewrite(add_one_day, Period.day(ONE))


def test_warehouse_rejects_unmanaged_directories_and_conflicting_specs(
    warehouse, table
):
    Path(warehouse.root.path, "theirs.parquet").mkdir()
    with pytest.raises(FileExistsError):
        warehouse.table(replace(COUNTS, name="theirs"))
    with pytest.raises(SchemaError):
        warehouse.table(replace(COUNTS, partition_by=()))


def test_day_partitions_are_zero_padded_and_overwritten_independently(spark, landing):
    landing.write(COLLISIONS, create_df(spark, COLLISIONS, COLLISION_ROWS))
    corrected_row = {**COLLISION_ROWS[0], "damage": 2.0}
    landing.write(COLLISIONS, create_df(spark, COLLISIONS, [corrected_row]))
    (file,) = list_data_files(
        f"{landing.root.path}/event/collision/year=2024/month=01/day=05"
    )
    assert pq.read_schema(file).names == COLLISIONS.payload.names
    assert_same_rows(
        landing.read(COLLISIONS),
        create_df(spark, COLLISIONS, [corrected_row, *COLLISION_ROWS[1:]]),
    )
    assert len(landing.read(COLLISIONS, Period.month(ONE)).inputFiles()) == 2
    assert len(landing.read(COLLISIONS, Period.day(date(2024, 1, 5))).inputFiles()) == 1
    assert landing.read(COLLISIONS, Period.day(TWO)).isEmpty()


def test_missing_landing_area_raises_file_not_found(landing):
    with pytest.raises(FileNotFoundError):
        landing.read(COLLISIONS)


def test_columns_resolve_by_name_and_missing_column_in_one_file_raises(spark, landing):
    landing.write(COLLISIONS, create_df(spark, COLLISIONS, COLLISION_ROWS))
    partition_dir = Path(landing.root.path, "event/collision/year=2024/month=01/day=31")
    null_damage_table = create_arrow_table(
        COLLISIONS, [{**COLLISION_ROWS[1], "damage": None}]
    )
    reordered_table = null_damage_table.select(["timestamp", "damage", "vehicle_id"])
    pq.write_table(reordered_table, partition_dir / "a b+c.parquet")
    loaded_df = landing.read(COLLISIONS, Period.month(ONE)).select(
        "vehicle_id", "damage"
    )
    assert_same_rows(loaded_df, [("car", 1.0), ("car", 1.0), ("car", None)])
    pq.write_table(
        null_damage_table.select(["timestamp", "vehicle_id"]),
        partition_dir / "short.parquet",
    )
    with pytest.raises(
        SchemaError, match="short.parquet: damage should be double but is missing"
    ):
        landing.read(COLLISIONS, Period.month(ONE))


def test_column_type_mismatch_raises_schema_error(spark, tmp_path):
    wrong_type_df = create_df(spark, COLLISIONS, COLLISION_ROWS).withColumn(
        "damage", lit("dented")
    )
    wrong_type_df.write.parquet(str(tmp_path / "collision.parquet"))
    with pytest.raises(SchemaError, match="damage should be double but is string"):
        read_table(spark, str(tmp_path), COLLISIONS)


def test_checkpoint_dir_contains_workspaces_and_is_required_on_cluster(spark):
    assert new_workspace(spark).startswith(spark.conf.get(CHECKPOINT_DIR_CONF))
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_checkpoint_dir(cluster_session)


def test_session_defaults_persist_until_last_overlapping_context_exits(spark):
    first_ctx, second_ctx = (
        session_defaults(spark, {"spark.roadtally.trial": "on"}) for _ in range(2)
    )
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        assert spark.conf.get("spark.roadtally.trial") == "on"
    assert spark.conf.get("spark.roadtally.trial", None) is None
