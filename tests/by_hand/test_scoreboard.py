"""Edge-case tests for the reports built on stored scores and habits."""

from __future__ import annotations

from datetime import date

from roadtally.functions.clock import DAY
from roadtally.sources.schemas import COLLISIONS, HABITS, SCORES, WARNINGS
from tests.by_hand.cases import (
    FEBRUARY,
    JANUARY,
    MIDNIGHT,
    TICK,
    TODAY,
    day,
    make_row,
    make_score_row,
)
from tests.comparison import assert_same_rows
from tests.rows import NAN


def test_lowest_scores_include_all_ties_at_rank_ten(run):
    final_scores = [*range(1, 11), 10, 11, NAN, None]
    components = {
        "other_score": 5,
        "brake_suspension_score": 5,
        "adas_safety_score": NAN,
    }
    score_rows = [
        make_score_row(f"car {n}", 0, score, **components)
        for n, score in enumerate(final_scores)
    ]
    result_df = run("lowest_scores_per_day", {SCORES: score_rows}).drop(
        "analysis_date", "vehicle_id"
    )
    assert_same_rows(
        result_df,
        [(float(n), n, "brake_suspension_score", 5.0) for n in final_scores[:11]],
    )


def test_percentiles_are_interpolated(run):
    score_rows = [
        make_score_row(f"car {n}", 0, score)
        for n, score in enumerate([10, 20, 20, 70, NAN])
    ]
    result_df = run("fleet_score_distribution", {SCORES: score_rows}).filter(
        "score_name = 'final_score'"
    )
    assert_same_rows(result_df, [(TODAY, "final_score", 4, 30.0, 13.0, 20.0, 55.0)])


def test_habit_ranking_ranks_ties_equally_and_looks_back_exactly_one_month(expect):
    december = date(2023, 12, 1)
    speeds = [
        ("a", FEBRUARY, 50),
        ("b", FEBRUARY, 50),
        ("c", FEBRUARY, 40),
        ("d", FEBRUARY, NAN),
    ]
    speeds += [("a", JANUARY, 30), ("b", december, 20)]
    expect(
        "habit_peer_ranking",
        {
            HABITS: [
                dict(zip(("vehicle_id", "analysis_month", "avg_speed"), row))
                for row in speeds
            ]
        },
        ("a", FEBRUARY, "avg_speed", 50.0, 3, 1 / 3, 30.0),
        ("b", FEBRUARY, "avg_speed", 50.0, 3, 1 / 3, None),
        ("c", FEBRUARY, "avg_speed", 40.0, 3, 0.0, None),
        ("a", JANUARY, "avg_speed", 30.0, 1, 0.0, None),
        ("b", december, "avg_speed", 20.0, 1, 0.0, None),
    )


def test_losses_are_weighted_and_tied_components_both_count_as_weakest(run):
    score_rows = [
        make_score_row("car", 0, 0, other_score=60, engine_powertrain_score=60)
    ]
    score_rows += [
        make_score_row("car", 1, 0, other_score=90),
        make_score_row("car", 2, 0, other_score=NAN),
    ]
    losses_df = run("score_loss_by_component", {SCORES: score_rows}).filter(
        "weakest_days > 0"
    )
    expected = [("other_score", 2, 5.0, 2), ("engine_powertrain_score", 2, 5.0, 1)]
    assert_same_rows(losses_df.drop("vehicle_id", "analysis_month"), expected)


def test_monthly_report_includes_months_with_only_events(expect):
    month_end = 11 * DAY + MIDNIGHT
    expect(
        "monthly_vehicle_report",
        {
            SCORES: [
                make_score_row("car", 0, 90),
                make_score_row("car", 1, 70),
                make_score_row("car", 2, NAN),
            ],
            HABITS: [
                {
                    "vehicle_id": "car",
                    "analysis_month": JANUARY,
                    "acceleration_events": 4,
                }
            ],
            COLLISIONS: [make_row(month_end - TICK)] * 2,
            WARNINGS: [make_row(month_end)],
        },
        ("car", JANUARY, 2, 80.0, 70.0, 4, *[None] * 5, 2, 0),
        ("car", FEBRUARY, 0, *[None] * 8, 0, 1),
    )


def test_incidents_in_thirty_day_window_are_attributed_to_latest_prior_score_band(
    expect,
):
    score_rows = [
        make_score_row("car", -7, 10),
        make_score_row("car", -6, 100),
        make_score_row("car", -5, 10),
    ]
    score_rows += [make_score_row("calm", -9, 90), make_score_row("calm", -8, 101)]
    start = -6 * DAY + MIDNIGHT
    end = 24 * DAY + MIDNIGHT
    collisions = [
        make_row(seconds) for seconds in (start - TICK, start, end - TICK, end)
    ]
    tables = {SCORES: score_rows, COLLISIONS: collisions}
    expect("score_versus_incidents", tables, (90, 2, 2, 0, 1, 0, 0.5))


def test_rolling_means_use_calendar_day_windows(run):
    final_scores = {-30: 0, -29: 20, -7: 40, -6: 60, -1: NAN, 0: 80}
    trend_df = run(
        "score_rolling_trend",
        {SCORES: [make_score_row("car", *item) for item in final_scores.items()]},
    )
    expected = "car", TODAY, 80.0, 70.0, 2, 50.0, 4, day(-6), 60.0
    assert_same_rows(trend_df.filter(trend_df["analysis_date"] == TODAY), [expected])


def test_low_score_streak_ends_at_score_of_eighty_or_missing_day(expect):
    final_scores = {0: 70, 1: 60, 2: 50, 3: 80, 4: 10, 5: 10, 7: 30, 8: 30, 9: 30}
    expect(
        "low_score_streaks",
        {SCORES: [make_score_row("car", *item) for item in final_scores.items()]},
        ("car", TODAY, day(2), 3, 50.0, 60.0, False),
        ("car", day(7), day(9), 3, 30.0, 30.0, True),
    )


def test_band_transition_is_attributed_to_month_of_later_date(expect):
    final_scores = {7: 10, 9: 100, 10: 90, 11: 89.9, 12: 0, 13: -1}
    expect(
        "score_band_transitions",
        {SCORES: [make_score_row("car", *item) for item in final_scores.items()]},
        (JANUARY, 90, 90, 1, 0.5),
        (JANUARY, 90, 80, 1, 0.5),
        (FEBRUARY, 80, 0, 1, 1.0),
    )
