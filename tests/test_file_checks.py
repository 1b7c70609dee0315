"""Tests that a schema mismatch in a single file fails every reader, regardless of file order."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadtally.cli import main
from roadtally.jobs.intake import validate_feeds
from roadtally.sources.extracts import read_table
from roadtally.sources.files import Folder
from roadtally.sources.schemas import ACCELERATIONS, SchemaError
from tests.rows import create_arrow_table, telemetry_row, utc

VALID_TABLE = create_arrow_table(
    ACCELERATIONS, [telemetry_row("car", utc("2024-01-19 12:00"), days_late=1)]
)


def cast_column(name: str, dtype: pa.DataType) -> pa.Table:
    return VALID_TABLE.drop_columns(name).append_column(
        name, VALID_TABLE[name].cast(dtype)
    )


INVALID_FILES = {
    "vehicle_speed should be double but is int": cast_column(
        "vehicle_speed", pa.int32()
    ),
    "timestamp_ntz but is timestamp": cast_column(
        "timestamp", pa.timestamp("us", "UTC")
    ),
    "vehicle_speed should be double but is missing": VALID_TABLE.drop_columns(
        "vehicle_speed"
    ),
    "folder_date should be date but is missing": VALID_TABLE.drop_columns(
        "folder_date"
    ),
}


def write_files(folder: Path, tables: list[pa.Table], **options) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    for i, table in enumerate(tables):
        pq.write_table(table, folder / f"é {i}+%.parquet", **options)


@pytest.mark.parametrize("problem", INVALID_FILES)
@pytest.mark.parametrize("position", [0, 1, 2])
def test_validation_fails_before_it_writes(warehouse, tmp_path, problem, position):
    tables = [
        INVALID_FILES[problem] if i == position else VALID_TABLE for i in range(3)
    ]
    write_files(tmp_path / f"{ACCELERATIONS.name}.parquet", tables)
    with pytest.raises(SchemaError, match=problem):
        validate_feeds(str(tmp_path), warehouse, [ACCELERATIONS])
    assert not warehouse.root.exists()


@pytest.mark.parametrize(
    "command",
    [
        "load --from 2024-01-20 --to 2024-01-20",
        "run --date 2024-01-21",
        "backfill-scores --deliver",
        "backfill-habits",
        "refresh-habits 2024-01-01",
        "rescore",
        "stream deduplicate",
    ],
)
def test_commands_fail_on_column_type_mismatch(landing, warehouse, command):
    expected_error, invalid_table = next(iter(INVALID_FILES.items()))
    folder = Path(landing.root.path, ACCELERATIONS.prefix, "year=2024/month=01/day=20")
    write_files(folder, [VALID_TABLE, VALID_TABLE, invalid_table])
    with pytest.raises(Exception, match=expected_error):
        main(
            [
                *command.split(),
                "--landing",
                landing.root.path,
                "--warehouse",
                warehouse.root.path,
            ]
        )
    assert not list(Path(warehouse.root.path).rglob("part-*"))


def test_int96_timestamp_is_not_accepted_as_timestamp_ntz(landing):
    folder = Path(landing.root.path, ACCELERATIONS.prefix, "year=2024/month=01/day=20")
    write_files(folder, [VALID_TABLE], use_deprecated_int96_timestamps=True)
    with pytest.raises(SchemaError, match="but is timestamp"):
        landing.read(ACCELERATIONS, {date(2024, 1, 20)})


def test_spark_job_count_is_independent_of_valid_file_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Folder, "last_bytes")

    def count_spark_jobs(num_files: int) -> int:
        data_dir = tmp_path / str(num_files)
        write_files(
            data_dir / f"{ACCELERATIONS.name}.parquet", [VALID_TABLE] * num_files
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", str(data_dir))
        read_table(spark, str(data_dir), ACCELERATIONS)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(data_dir)))

    assert count_spark_jobs(2) == count_spark_jobs(450) == 2


def test_validates_schema_on_hadoop_only_filesystem(spark, tmp_path):
    for name, tables in ("good", [VALID_TABLE, VALID_TABLE]), (
        "bad",
        [VALID_TABLE, VALID_TABLE.drop_columns("timestamp")],
    ):
        write_files(tmp_path / name / f"{ACCELERATIONS.name}.parquet", tables)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tests.link./in", tmp_path.as_uri()
    )
    assert read_table(spark, "viewfs://tests/in/good", ACCELERATIONS).count() == 2
    with pytest.raises(SchemaError, match="timestamp should be"):
        read_table(spark, "viewfs://tests/in/bad", ACCELERATIONS)
