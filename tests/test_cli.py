"""End-to-end CLI tests, from raw tables to warehouse reports."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from roadtally.catalog import all_queries, equivalent_sql
from roadtally.cli import main
from roadtally.functions.clock import Period
from roadtally.jobs import latest_state, repairs
from roadtally.models import oil_temperature
from roadtally.models.linear import LinearModel
from roadtally.sources.extracts import read_table
from roadtally.sources.schemas import HABIT_STAGING, HABITS, PERIODIC, SCORES
from roadtally.sources.warehouse import Warehouse
from roadtally.streaming.ingest import read_distinct_accelerations
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture
def run(landing, warehouse, odd_dir):
    main(["export", "--data", odd_dir, "--landing", landing.root.path])
    path_args = ["--landing", landing.root.path, "--warehouse", warehouse.root.path]
    return lambda command: main([*command.split(), *path_args])


def test_every_query_is_listed_with_a_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries())


def test_rescore_after_nightly_run_includes_late_data(run, warehouse, odd_dir):
    run("run --date 2024-01-21")
    run("rescore --from 2024-01-21")
    date_filter = "analysis_date = DATE '2024-01-20'"
    expected_sql = f"FROM ({equivalent_sql('stream_daily_scores')}) WHERE {date_filter}"
    assert assert_matches_sql(
        warehouse.table(SCORES).read().filter(date_filter), expected_sql, odd_dir
    )


def test_backfills_and_merges(run, warehouse, odd_dir, capsys):
    run("backfill-scores")
    run("backfill-habits --deliver")
    run("merge-state")
    run("stream deduplicate")
    results = {
        "stream_monthly_habits": warehouse.table(HABITS).read(),
        "daily_score_backfill": warehouse.table(repairs.SCORE_HISTORY).read(),
        "monthly_habit_backfill": warehouse.table(repairs.HABIT_HISTORY).read(),
        "vehicle_latest_state": latest_state.read_current_state(
            warehouse.table(latest_state.VEHICLE_STATE)
        ),
        "stream_deduplicate": read_distinct_accelerations(warehouse),
    }
    for name, result_df in results.items():
        assert_matches_sql(result_df, equivalent_sql(name), odd_dir)
    run("refresh-habits 2024-02-01")
    assert (
        warehouse.table(HABIT_STAGING)
        .read()
        .select("analysis_month")
        .distinct()
        .count()
        == 1
    )
    run("sketch-activity --from 2024-01-01 --to 2024-01-31")
    assert int(capsys.readouterr().out) > 0


def test_query_reads_loaded_warehouse_and_rejects_existing_output(
    run, warehouse, odd_dir, tmp_path
):
    run("load --feed warning_light --from 1900-01-01 --to 2100-01-01")
    output = str(tmp_path / "episodes")
    command = [
        "query",
        "warning_episodes",
        "--data",
        warehouse.root.path,
        "--output",
        output,
    ]
    main(command)
    output_df = warehouse.spark.read.parquet(output)
    assert_matches_sql(output_df, equivalent_sql("warning_episodes"), odd_dir)
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)


def test_validate_prints_counts_and_refuses_to_overwrite_input(
    warehouse, odd_dir, capsys
):
    main(["validate", "--data", odd_dir, "--warehouse", warehouse.root.path])
    assert "too_long" in capsys.readouterr().out
    with pytest.raises(ValueError, match="must differ"):
        main(
            [
                "validate",
                "--data",
                f"{warehouse.root.path}/.",
                "--warehouse",
                warehouse.root.path,
            ]
        )


def test_query_saves_table_or_model_to_specified_warehouse(
    spark, warehouse, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.delattr(Warehouse, "temporary")
    path_args = ["--data", sample_dir, "--warehouse", warehouse.root.path]
    output = tmp_path / "oil"
    main(["query", "ignition_trips", *path_args])
    trips_df = warehouse.existing_table("ignition_trips").read()
    assert assert_matches_sql(trips_df, equivalent_sql("ignition_trips"), sample_dir)

    main(["query", "oil_temp_imputation", *path_args, "--output", str(output)])
    model = LinearModel.load(warehouse, oil_temperature.MODEL_NAME)
    periodic_df = read_table(spark, sample_dir, PERIODIC)
    holdout = Period(first=date(2024, 2, 15))
    estimates_df = oil_temperature.estimate_oil_temperature(periodic_df, model, holdout)
    assert_same_rows(estimates_df, spark.read.parquet(str(output)))

    with pytest.raises(ValueError, match="keeps no table"):
        main(["query", "day_trips", *path_args])
