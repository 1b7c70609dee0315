"""Test recurring route detection on journeys with known routes."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import numpy as np
import pytest

from roadtally.plans.driving.journeys import (
    find_routes,
    origin_destination_flows,
    recurring_routes,
)
from roadtally.sources.schemas import PERIODIC
from tests.rows import create_df, telemetry_row, utc

# Synthetic locations. HOME is on a grid corner, so GPS noise spreads it across four cells.
HOME = (36.25, 127.75)
WORK = (36.3, 127.85)
BEACH = (36.0, 127.5)
NORTH_ROAD = [HOME, (36.3, 127.75), WORK]
EAST_ROAD = [HOME, (36.25, 127.85), WORK]


def generate_trip(
    vehicle_id: str, day: int, hour: int, waypoints: list, seconds_per_fix: int = 150
) -> list[dict]:
    rng = Random(f"{vehicle_id} {day} {hour}")
    start = utc(f"2024-01-{day:02} {hour:02}:00")
    progress = np.linspace(0, len(waypoints) - 1, 11)
    latitudes, longitudes = (
        np.interp(progress, range(len(waypoints)), axis) for axis in zip(*waypoints)
    )
    return [
        telemetry_row(
            vehicle_id,
            start + timedelta(seconds=step * seconds_per_fix),
            location_latitude=latitudes[step] + rng.gauss(0, 0.0003),
            location_longitude=longitudes[step] + rng.gauss(0, 0.0003),
        )
        for step in range(len(progress))
    ]


def test_journeys_are_grouped_by_endpoints_direction_and_path(spark):
    routes = {
        1: [generate_trip("car", day, 8, NORTH_ROAD) for day in range(1, 8)],
        2: [generate_trip("car", day, 18, NORTH_ROAD[::-1]) for day in range(1, 6)],
        3: [generate_trip("car", day, 8, EAST_ROAD) for day in range(11, 14)],
        None: [generate_trip("car", 20, hour, [HOME, BEACH]) for hour in (9, 12, 15)],
    }
    routes[1].append(generate_trip("car", 9, 8, NORTH_ROAD, seconds_per_fix=300))
    routes[1][0][5]["location_latitude"] += 3
    routes[None].append(generate_trip("visitor", 1, 7, NORTH_ROAD))
    rows = [row for journeys in routes.values() for fixes in journeys for row in fixes]
    journeys_by_start = {
        row.start_time: row
        for row in find_routes(create_df(spark, PERIODIC, rows)).collect()
    }
    assert {start: row.route_id for start, row in journeys_by_start.items()} == {
        fixes[0]["timestamp"]: route
        for route, journeys in routes.items()
        for fixes in journeys
    }
    delayed = journeys_by_start[utc("2024-01-09 08:00")]
    assert (
        delayed.route_journeys,
        delayed.route_minutes,
        delayed.minutes_over_usual,
    ) == (8, 25, 25)
    assert delayed.route_km == pytest.approx(14.5, abs=0.2)


def test_vehicles_sharing_an_id_are_not_assigned_a_route(spark):
    rows = []
    for day in range(1, 6):
        rows += generate_trip("shared", day, 8, NORTH_ROAD)
        rows += generate_trip("shared", day, 8, [BEACH, BEACH], seconds_per_fix=160)
    journeys = find_routes(create_df(spark, PERIODIC, rows)).collect()
    assert [row.route_id for row in journeys] == [None] * 5


def test_every_journey_is_listed_once(spark, odd_dir):
    journey_keys = [row[:2] for row in recurring_routes(spark, odd_dir).collect()]
    flows = origin_destination_flows(spark, odd_dir).collect()
    assert (
        len(journey_keys)
        == len(set(journey_keys))
        == sum(row.journeys for row in flows)
    )


def test_journeys_on_same_route_have_similar_distances(spark, sample_dir):
    journeys = recurring_routes(spark, sample_dir).toPandas()
    matched = journeys.dropna(subset="route_id")
    assert len(matched) > len(journeys) / 3
    assert (matched.distance_km / matched.route_km).between(0.8, 1.25).mean() > 0.9
