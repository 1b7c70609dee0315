"""Tests for vehicle ID inference and its operators, using brute-force and hand-computed results."""

from __future__ import annotations

import random
from itertools import pairwise

from roadtally.functions.identity import FACTORY_DEFAULT_ID
from roadtally.operators.boxes import join_points_to_boxes
from roadtally.operators.sequences import consecutive_pairs
from roadtally.plans.quality.attribution import infer_vehicle_ids
from roadtally.sources.schemas import ENGINE
from tests.rows import create_df, telemetry_row, utc


def test_point_in_box_join_matches_brute_force_for_any_magnitude_and_sign(strained):
    rng = random.Random(3)
    edge_values = [-(2**63), 2**63 - 1, -1, 0]
    values = [
        *edge_values,
        *(rng.randint(-(2**bits), 2**bits) for bits in (*range(12), 30, 50)),
    ]
    points = [(point_id, *rng.choices(values, k=3)) for point_id in range(400)]
    boxes = [
        (box_id, *zip(*(sorted(rng.choices(values, k=2)) for _ in range(3))))
        for box_id in range(200)
    ]
    boxes += [
        (200 + point_id, tuple(coords), tuple(coords))
        for point_id, *coords in points[:20]
    ]
    boxes += [(300, (5, 0, 0), (4, 9, 9))]
    corner_type = "struct<x: long, y: long, z: long>"
    pairs_df = join_points_to_boxes(
        strained.createDataFrame(points, "point long, x long, y long, z long"),
        strained.createDataFrame(
            boxes, f"box long, low {corner_type}, high {corner_type}"
        ),
        [{"x": 1}, {"y": 2, "z": 5}],
    )
    assert sorted(pairs_df.select("point", "box").collect()) == [
        (point_id, box_id)
        for point_id, *coords in points
        for box_id, low, high in boxes
        if all(
            lower <= value <= upper for lower, value, upper in zip(low, coords, high)
        )
    ]


def test_consecutive_points_are_paired_across_any_number_of_empty_slots(strained):
    seconds = [-2e9, 0, 1, 419, 420, 421, 5_000, 1e6, 1e6 + 1, 6e8]
    points = [
        (key, utc("2024-01-20", offset), n)
        for key in "ab"
        for n, offset in enumerate(seconds)
    ]
    df = strained.createDataFrame(points, "key string, timestamp timestamp_ntz, n long")
    pairs_df = consecutive_pairs(df, ["key"], ["n"]).select("key", "low.n", "high.n")
    assert sorted(pairs_df.collect()) == [
        (key, *pair) for key in "ab" for pair in pairwise(range(10))
    ]


def reading(vehicle_id, hours, distance, gear_changes=0, shocks=0, label=None):
    counters = {
        "transmission_gear_change_count": gear_changes,
        "suspension_shock_count": shocks,
    }
    timestamp = utc("2024-01-20", hours * 3600)
    return telemetry_row(
        vehicle_id,
        timestamp,
        total_distance=distance,
        gear_position_mode=label,
        **counters,
    )


def test_infers_vehicle_id_when_counters_match_exactly_one_vehicle(strained):
    rows = [
        *[reading("A", 0, 100), reading("A", 1, 110, 5, 0), reading("A", 1, 105, 0, 7)],
        *[
            reading("A", 2, 0),
            reading("A", 900, 5_000, 50, 70),
            reading("A", 901, 5_010, 0, 70),
        ],
        *[reading("a", 0, 100), reading("a", 0.5, 101)],
        *[reading(FACTORY_DEFAULT_ID, 1, 110, 5, 7, "on a point")] * 40,
        reading(None, 500, 3_000, 20, 20, "in a long gap"),
        reading("", 0.2, 101, 0, 0, "fits two"),
        reading(None, 0.9, 109, 6, 0, "one counter off"),
        reading(None, 900.5, 5_005, 20, 70, "across a reset"),
        reading(None, 0.2, 101, None, 0, "unusable"),
    ]
    actual = infer_vehicle_ids(create_df(strained, ENGINE, rows)).collect()
    assert len(actual) == 45
    assert {
        (row.gear_position_mode, row.candidates, row.attributed_id) for row in actual
    } == {
        ("on a point", 1, "A"),
        ("in a long gap", 1, "A"),
        ("fits two", 2, None),
        ("one counter off", 0, None),
        ("across a reset", 0, None),
        ("unusable", 0, None),
    }
