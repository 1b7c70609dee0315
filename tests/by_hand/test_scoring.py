"""Tests for score audits, deductions and cleaning. A day with one empty engine row scores 78.5."""

from __future__ import annotations

import pytest

from roadtally.functions.clock import DAY, HOUR
from roadtally.plans.scoring.cleaned import cleaned_daily_scores
from roadtally.sources.schemas import ACCELERATIONS, ENGINE, PERIODIC, SCORES
from tests.by_hand.cases import JANUARY, TODAY, day, on, make_row, make_score_row
from tests.comparison import assert_same_rows, physical_plan
from tests.rows import NAN, utc


def gear_count_rows(*readings):
    return [
        make_row(seconds, transmission_gear_change_count=count)
        for seconds, count in readings
    ]


def misdated_rows(local_time, count):
    return [{**gear_count_rows((0, count))[0], "timestamp": utc(local_time)}]


COUNTER_CASES = {
    "a row from 1970": (
        gear_count_rows((0, 636_121), (600, 636_141))
        + misdated_rows("1970-01-02", 636_130),
        20,
    ),
    "a row from 2043": (
        gear_count_rows((0, 636_121), (600, 636_141))
        + misdated_rows("2043-09-05", 636_130),
        20,
    ),
    "a trip 9 hours ahead": (
        gear_count_rows(
            (0, 5_100), (60, 5_110), (9 * HOUR + 120, 5_110), (9 * HOUR + 180, 5_130)
        )
        + gear_count_rows((240, 5_130), (300, 5_140)),
        40,
    ),
    "9 hours ahead into tomorrow": (
        gear_count_rows((0, 5_100), (5 * HOUR, 5_140))
        + misdated_rows("2024-01-21 01:00", 5_120),
        40,
    ),
    "a small fall": (
        gear_count_rows((0, 9_000), (60, 9_010), (120, 9_008), (180, 9_020)),
        20,
    ),
    "a true reset": (gear_count_rows((0, 9_000), (60, 9_010), (120, 4), (180, 11)), 21),
    "an old reading after a reset": (
        gear_count_rows((0, 9_000), (60, 4), (120, 9_005), (180, 9_006)),
        5,
    ),
}


@pytest.mark.parametrize("case", COUNTER_CASES)
def test_cleaned_count_excludes_lifetime_counter_total(run, case):
    readings, expected_count = COUNTER_CASES[case]
    cleaned_df = run("cleaned_daily_scores", {ENGINE: readings})
    assert cleaned_df.select("analysis_date", "gear_change_count").collect() == [
        (TODAY, expected_count)
    ]


def test_cleaned_counts_are_plausible_for_real_vehicles_in_large_fleet(
    spark, large_dir
):
    cleaned_df = cleaned_daily_scores(spark, large_dir).filter(
        "vehicle_id != 'VH-00000000'"
    )
    assert cleaned_df.agg({"gear_change_count": "max"}).first()[0] < 2_000


def test_cleaning_ignores_duplicates_and_error_codes_and_counts_trips(run):
    coolant_rows = [
        make_row(0, engine_coolant_temp=85),
        make_row(150, engine_coolant_temp=215),
    ]
    engine_rows = [on(0, dct_count=3), on(60, dct_count=3)]
    tables = {
        ENGINE: engine_rows,
        PERIODIC: coolant_rows,
        ACCELERATIONS: [make_row(5)] * 4,
    }
    columns = (
        "engine_start_count",
        "suddenacc_count",
        "final_score",
        "usual_final_score",
    )
    assert run("cleaned_daily_scores", tables).select(*columns).collect() == [
        (1, 1, 91, 77.8)
    ]


def test_audit_classifies_scores_as_matching_stale_missing_or_unsupported(expect):
    stored_scores = [
        make_score_row("a", 0, 78.5),
        make_score_row("b", 0, 80),
        make_score_row("c", 0, 74),
        make_score_row("d", 0, NAN),
    ]
    engine_rows = [
        make_row(0, vehicle_id) for vehicle_id in ("a", "b", "c", "d", "e", None)
    ]
    expect(
        "score_table_audit",
        {ENGINE: engine_rows, SCORES: [*stored_scores, make_score_row("a", 1, 50)]},
        (TODAY, 1, 3, 1, 0, 3.0, 4.5),
        (day(1), 0, 0, 0, 1, None, None),
    )


def test_nightly_score_error_reflects_late_data_and_ignores_invalid_timestamps(run):
    engine_rows = [
        make_row(0, "a"),
        make_row(0, "b"),
        make_row(0, "c", days_late=1),
        *misdated_rows("1970-01-02", 1),
    ]
    late_coolant_rows = [make_row(0, "b", days_late=2, engine_coolant_temp=85)]
    result_df = run(
        "nightly_score_error", {ENGINE: engine_rows, PERIODIC: late_coolant_rows}
    )
    assert physical_plan(result_df, "simple").count("FileScan") == 4
    assert result_df.collect() == [(TODAY, 1, 1, 1, 12.5, 12.5)]


def test_deductions_list_each_penalised_metric(expect):
    engine_rows = [make_row(0, dct_count=1, abs_activation_count=0)]
    engine_rows += [make_row(9, dct_count=3, abs_activation_count=5)]
    oil_metric = "transmission_drivetrain_score", "transmission_oil_temp_avg"
    expect(
        "score_deductions",
        {ENGINE: engine_rows, PERIODIC: [make_row(0, engine_coolant_temp=NAN)]},
        ("car", TODAY, "engine_powertrain_score", "dtc_count", 2.0, False, 50.0, 2.5),
        ("car", TODAY, *oil_metric, 0.0, True, 0.0, 9.0),
    )


def test_rule_review_counts_how_often_a_rule_deducts_points(run):
    coolant_rows = [
        make_row(0, vehicle_id, engine_coolant_temp=value)
        for vehicle_id, value in zip("abc", (85, 95, NAN))
    ]
    engine_rows = [make_row(0, vehicle_id) for vehicle_id in "abc"] + [
        make_row(DAY, "a")
    ]
    review_df = run(
        "scoring_rule_review", {ENGINE: engine_rows, PERIODIC: coolant_rows}
    )
    result_df = review_df.filter("metric = 'engine_coolant_temp_avg'").drop(
        "component", "metric"
    )
    assert_same_rows(result_df, [(JANUARY, 4, 2, 2, 1, (2.5 + 12.5) / 4)])
