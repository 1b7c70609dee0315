"""Compare operators with brute-force results on random data with many ties and boundary cases."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timedelta
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from roadtally.operators import bloom
from roadtally.operators.asof import asof_join_backward, asof_join_nearest
from roadtally.operators.bloom import bloom_anti_join, bloom_semi_join
from roadtally.operators.covariance import pairwise_moments
from roadtally.operators.histograms import histogram, moments, percentiles
from roadtally.operators.lookback import labels_after, labels_before, aggregate_lookback
from roadtally.operators.neighbours import nearest_neighbours
from roadtally.operators.regions import connected_regions
from roadtally.operators.sequences import (
    SLOT_SECONDS_CONF,
    label_runs,
    aggregate_partial_runs,
    slot_seconds,
    summarise_runs,
    with_last_known,
)
from roadtally.operators.sessions import sessionise
from roadtally.operators.skew import (
    SKEW_THRESHOLD_CONF,
    salted_join,
    split_skewed_groups,
    with_salt,
)
from tests.comparison import assert_same_rows, physical_plan
from tests.rows import INF, NAN
from tests.settings import session_settings

TOLERANCE_SECONDS = 60
TOLERANCE = timedelta(seconds=TOLERANCE_SECONDS)
POINT_SCHEMA = "key string, timestamp timestamp_ntz, value long"


def random_points(seed: int) -> list[tuple]:
    """Generate two ordered time series that span the Unix epoch."""
    rng, points = Random(seed), []
    for key, count in (("busy", 400), ("quiet", 40)):
        ts = datetime(1969, 12, 31, 23)
        for _ in range(count):
            ts += timedelta(seconds=rng.choice([10] * 12 + [20, 50, 60, 70, 900]))
            points.append((key, ts, rng.choice([1] * 8 + [2, 3])))
    return points


POINTS = random_points(1)
EVENTS = random_points(2)

SLOT_CONFIGS = {
    "narrow slots": {SLOT_SECONDS_CONF: "25"},
    "wide slots": {SLOT_SECONDS_CONF: "3600"},
    "slots of a cluster": {"spark.sql.shuffle.partitions": "20000"},
}


@pytest.fixture(params=SLOT_CONFIGS)
def points(request, spark):
    with session_settings(
        spark, {**SLOT_CONFIGS[request.param], SKEW_THRESHOLD_CONF: "5"}
    ):
        yield spark.createDataFrame(POINTS, POINT_SCHEMA)


@pytest.fixture
def events(spark):
    return spark.createDataFrame(EVENTS, POINT_SCHEMA).drop("value")


def split_into_runs(continues_run) -> list[tuple]:
    runs = []
    for point in POINTS:
        prev = runs[-1][-1] if runs else None
        within_tolerance = (
            prev and prev[0] == point[0] and point[1] - prev[1] <= TOLERANCE
        )
        if within_tolerance and continues_run(prev, point):
            runs[-1].append(point)
        else:
            runs.append([point])
    return [(run[0][0], run[0][1], run[-1][1], len(run)) for run in runs]


def points_between(key: str, start: datetime, end: datetime) -> list[tuple]:
    return [(ts, value) for k, ts, value in POINTS if k == key and start <= ts <= end]


@pytest.mark.parametrize(
    ("partitions", "reach", "width"),
    [(200, 0, 3600), (2_000, 300, 907), (100_000, 300, 300), (100_000, 0, 60)],
)
def test_slot_width_shrinks_to_lower_bound_as_partitions_increase(
    spark, partitions, reach, width
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        assert slot_seconds(spark.range(0), reach) == width


def test_runs_of_equal_values(points):
    labelled_df = label_runs(points, ["key"], TOLERANCE_SECONDS, same="value").filter(
        "NOT alone"
    )
    result = summarise_runs(
        labelled_df, ["key"], {"n": (F.sum, lit(1))}, keep=col("n") >= 3
    )
    runs = split_into_runs(lambda prev, point: prev[2] == point[2])
    assert_same_rows(result, [run for run in runs if run[3] >= 3])


def test_runs_end_after_stop_flag(points):
    flagged_df = points.withColumn("stop", expr("value = 3"))
    labelled_df = label_runs(flagged_df, ["key"], TOLERANCE_SECONDS, ends_after="stop")
    result = summarise_runs(labelled_df, ["key"], {"n": (F.sum, lit(1))})
    assert_same_rows(result, split_into_runs(lambda prev, _: prev[2] != 3))


def test_short_partial_runs_are_kept_only_near_slot_boundary(spark):
    boundary = datetime(2024, 1, 20, 12)
    epsilon = timedelta(microseconds=1)
    end_times = {
        "within reach": boundary - TOLERANCE,
        "early": boundary - TOLERANCE - epsilon,
    }
    points_df = spark.createDataFrame(
        [(key, ts, 1) for key, ts in end_times.items()], POINT_SCHEMA
    )
    labelled_df = label_runs(points_df, ["key"], TOLERANCE_SECONDS)
    partial_runs_df = aggregate_partial_runs(
        labelled_df, ["key"], {"n": (F.sum, lit(1))}, keep=col("n") >= 2
    )
    assert_same_rows(partial_runs_df.select("key"), [("within reach",)])


def test_sessionise_splits_on_gaps(points):
    result = sessionise(points, ["key"], TOLERANCE_SECONDS, {"n": (F.sum, lit(1))})
    assert_same_rows(result, split_into_runs(lambda *_: True))


def test_last_known_values_skip_nulls_and_empty_slots(points):
    last_known, expected = {}, []
    for key, ts, value in POINTS:
        expected.append((key, ts, last_known.get(key)))
        if value != 1:
            last_known[key] = value
    sparse_df = points.withColumn("value", expr("nullif(value, 1)"))
    result = with_last_known(sparse_df, ["key"], ["value"])
    assert_same_rows(result.drop("value"), expected)


def test_asof_join_backward_preserves_duplicate_events_and_nulls(spark, points):
    rows = [*EVENTS, *[EVENTS[9]] * 50, (None, EVENTS[9][1], 1), ("busy", None, 1)]
    result = asof_join_backward(
        spark.createDataFrame(rows, POINT_SCHEMA).drop("value"),
        points,
        ["key"],
        TOLERANCE_SECONDS,
    )
    expected = []
    for key, ts, _ in rows:
        candidates = points_between(key, ts - TOLERANCE, ts) if ts else []
        expected.append((key, ts, *max(candidates, default=(None, None))))
    assert_same_rows(result.select("key", "timestamp", "match.*"), expected)


def test_asof_join_nearest_breaks_ties_by_earlier_timestamp(points, events):
    expected = []
    for key, ts, _ in EVENTS:
        candidates = points_between(key, ts - TOLERANCE, ts + TOLERANCE)
        nearest = min(
            candidates,
            key=lambda point: (abs(point[0] - ts), point),
            default=(None, None),
        )
        expected.append((key, ts, *nearest))
    result = asof_join_nearest(events, points, ["key"], TOLERANCE_SECONDS)
    assert_same_rows(result.select("key", "timestamp", "match.*"), expected)


def test_lookback_aggregates_and_labels_around_events(points, events):
    expected_aggs = []
    expected_before = set()
    expected_after = set()
    for key, ts, _ in EVENTS:
        values = [value for _, value in points_between(key, ts - TOLERANCE, ts)]
        expected_aggs.append((key, ts, sum(values) or None, max(values, default=None)))
        expected_before |= {(key, ts, value) for value in values}
        lookahead_points = points_between(key, ts, ts + TOLERANCE)
        expected_after |= {
            (key, ts, value) for point_ts, value in lookahead_points if point_ts > ts
        }
    aggs = {"total": (F.sum, col("value")), "top": (F.max, col("value"))}
    assert_same_rows(
        aggregate_lookback(events, points, ["key"], TOLERANCE_SECONDS, aggs),
        expected_aggs,
    )
    assert_same_rows(
        labels_before(events, points, ["key"], "value", TOLERANCE_SECONDS),
        expected_before,
    )
    assert_same_rows(
        labels_after(events, points, ["key"], "value", TOLERANCE_SECONDS),
        expected_after,
    )


def test_salting_distributes_skewed_key_without_losing_rows(spark):
    left_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "id"
    )
    right_df = spark.range(0, 500, 2).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS partner"
    )
    with session_settings(spark, {SKEW_THRESHOLD_CONF: "1000"}):
        salted_df, replicated_df = with_salt(left_df, right_df, ["key"])
        joined_df = salted_join(left_df, right_df, ["key"], "left")
        unskewed_df, skewed_df = split_skewed_groups(left_df, ["key"])
    assert (
        salted_df.groupBy("key", "lane").count().agg(F.max("count")).first()[0] < 1500
    )
    assert (
        replicated_df.filter("key != 0").count() == right_df.filter("key != 0").count()
    )
    assert Counter(joined_df.collect()) == Counter(
        left_df.join(right_df, "key", "left").collect()
    )
    assert skewed_df.select("key").distinct().collect() == [(0,)]
    assert unskewed_df.count() + skewed_df.count() == left_df.count()


def test_salting_distributes_duplicates_independently_of_input_order(spark):
    def count_salted_rows(values: list[int]) -> Counter:
        df = spark.createDataFrame(
            [("hot", value) for value in values], "key string, value long"
        )
        with session_settings(spark, {SKEW_THRESHOLD_CONF: "100"}):
            salted_df, _ = with_salt(df.coalesce(1), df.limit(1), ["key"])
        return Counter(salted_df.repartition("key", "lane").collect())

    values = [0] * 2000 + list(range(500))
    row_counts = count_salted_rows(values)
    assert row_counts.total() == len(values) and max(row_counts.values()) < 150
    assert count_salted_rows(values[::-1]) == row_counts


def test_percentiles_and_moments_of_histograms(spark):
    rng = Random(3)
    groups = {
        "ties": [float(rng.randint(-3, 3)) for _ in range(500)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 9) for _ in range(500)],
        "far from zero": [1e6 + rng.randint(0, 64) for _ in range(500)],
        "constant": [0.1] * 7,
        "single": [4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    histogram_df = histogram(
        spark.createDataFrame(rows, "key string, value double"), ["key"]
    )
    quantiles = {"least": 0.0, "p10": 0.1, "median": 0.5, "most": 1.0}
    assert_same_rows(
        percentiles(histogram_df, ["key"], quantiles),
        [
            (key, *np.quantile(values, list(quantiles.values())))
            for key, values in groups.items()
        ],
    )
    assert_same_rows(
        moments(histogram_df, ["key"]),
        [
            (k, len(v), len({*v}), min(v), max(v), np.mean(v), np.var(v))
            for k, v in groups.items()
        ],
    )


def test_pairwise_moments_use_pairwise_complete_rows(spark):
    rng, rows = Random(4), []
    for _ in range(600):
        sparse_value = rng.choice([rng.random(), rng.random(), None, NAN, INF])
        is_valid = sparse_value is not None and math.isfinite(sparse_value)
        constant_when_valid = 0.1 if is_valid else 7 * rng.random()
        rows.append((1e6 + rng.gauss(0, 1), sparse_value, constant_when_valid, None))
    names = ["offset", "patchy", "flat", "absent"]
    df = spark.createDataFrame(rows, ", ".join(f"{name} double" for name in names))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}
    ):
        result = pairwise_moments(df, names).collect()
    columns = dict(zip(names, np.array(rows, dtype=float).T))
    expected = []
    for a, b in product(names, repeat=2):
        both_finite = np.isfinite(columns[a]) & np.isfinite(columns[b])
        x = columns[a][both_finite]
        y = columns[b][both_finite]
        stats = [None] * 5
        if both_finite.any():
            dx, dy = x - x.mean(), y - y.mean()
            stats = [x.mean(), y.mean(), dx @ dx, dy @ dy, dx @ dy]
        expected.append((a, b, len(x), *stats))
    assert_same_rows(result, expected)
    assert [row.squares_a for row in result if row[:2] == ("flat", "patchy")] == [0.0]


@pytest.mark.parametrize("cell_size", [20, 1000])
def test_nearest_neighbours_are_exact(spark, cell_size):
    rng = Random(5)
    groups = {
        "scattered": [[rng.gauss(0, 1) for _ in range(3)] for _ in range(300)]
        + [[50.0] * 3],
        "lattice": [[float(rng.randint(0, 4)) for _ in range(3)] for _ in range(200)],
        "copies": [[1.0] * 3] * 60 + [[2.0] * 3] * 2,
        "few": [[0.0] * 3, [1.0] * 3, [3.0] * 3],
        "alone": [[0.0] * 3],
    }
    rows = [
        (group, f"{n}é", vector)
        for group in groups
        for n, vector in enumerate(groups[group])
    ]
    expected = []
    for group, point_id, vector in rows:
        neighbours = sorted(
            (
                math.sqrt(sum((x - y) ** 2 for x, y in zip(vector, other_vector))),
                other_id,
            )
            for other_group, other_id, other_vector in rows
            if other_group == group and other_id != point_id
        )
        expected += [
            (group, point_id, rank, *neighbour[::-1])
            for rank, neighbour in enumerate(neighbours[:5], 1)
        ]
    df = spark.createDataFrame(rows, "group string, id string, position array<double>")
    assert_same_rows(nearest_neighbours(df, 3, 5, cell_size), expected)


@pytest.mark.parametrize("tile_size", [3, 512])
def test_connected_regions_follow_long_chains_across_tiles(spark, tile_size):
    rng = Random(6)
    cells = {(rng.randint(-20, 20), rng.randint(-20, 20)) for _ in range(550)}
    cells |= {(100 + step % 2, step) for step in range(-700, 700)}
    region_by_cell = {}
    for root in sorted(cells):
        frontier = [root]
        while frontier:
            cell = frontier.pop()
            if cell in cells and cell not in region_by_cell:
                region_by_cell[cell] = root
                frontier += [
                    (cell[0] + dy, cell[1] + dx)
                    for dy, dx in product((-1, 0, 1), repeat=2)
                ]
    df = spark.createDataFrame(list(cells), "cell_lat long, cell_lon long")
    expected = [(*cell, *region) for cell, region in region_by_cell.items()]
    assert_same_rows(connected_regions(df, tile_size), expected)


@pytest.mark.parametrize(
    ("words", "most"), [(2**22, 1_000), (250, 3_000), (1, 100_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    strained, monkeypatch, words, most
):
    monkeypatch.setattr(bloom, "_WORDS", words)
    matched_df = bloom_semi_join(
        strained.range(100_000), strained.range(0, 100_000, 100), ["id"]
    )
    assert physical_plan(matched_df, "simple").count("Exchange hashpartitioning") == 1
    assert matched_df.filter("id % 100 = 0").count() == 1_000
    assert matched_df.count() <= most
    unmatched_df = bloom_anti_join(
        strained.range(100_000), strained.range(0, 100_000, 100), ["id"]
    )
    assert sorted(row.id for row in matched_df.union(unmatched_df).collect()) == list(
        range(100_000)
    )
