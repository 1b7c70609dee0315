"""Tests for time and rounding expressions, using Python arithmetic as the reference."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roadtally.functions import clock
from roadtally.functions.clock import Period, analysis_day, analysis_month
from roadtally.functions.numeric import (
    floor_to_multiple,
    integer_mean,
    round_exact,
    round_scaled,
)
from tests.rows import LOCAL_OFFSET, to_local_date, utc
from tests.settings import session_settings

TIMESTAMPS = [
    utc(f"{day} {time}", seconds)
    for day in (
        "1900-03-01",
        "1969-12-31",
        "1970-01-01",
        "2024-02-01",
        "2024-03-10",
        "2043-12-31",
    )
    for time in ("00:00", "06:00", "09:00", "11:30", "20:00")
    for seconds in (-0.000001, 0, 0.5)
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_local_time_is_independent_of_session_time_zone(spark, zone):
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        actual = (
            spark.createDataFrame(
                [(ts,) for ts in TIMESTAMPS], "timestamp timestamp_ntz"
            )
            .select(
                clock.local_date(),
                clock.local_month(),
                clock.is_night(),
                clock.time_bucket_start(300, clock.time_bucket(300)),
                clock.from_epoch_micros(clock.epoch_micros()),
                Period.month(date(2024, 2, 9)).holds_timestamp(),
            )
            .collect()
        )
    assert actual == [
        (
            to_local_date(ts),
            to_local_date(ts).replace(day=1),
            not 6 <= (ts + LOCAL_OFFSET).hour < 20,
            ts - (ts - datetime.min) % timedelta(minutes=5),
            ts,
            to_local_date(ts).replace(day=1) == date(2024, 2, 1),
        )
        for ts in TIMESTAMPS
    ]


def test_analysis_periods_are_based_on_day_before_run_date():
    assert analysis_day(date(2024, 3, 1)) == Period.day(date(2024, 2, 29))
    assert analysis_month(date(2024, 3, 1)) == Period(
        date(2024, 2, 1), date(2024, 2, 29)
    )
    assert analysis_month(date(2024, 1, 1)) == Period(
        date(2023, 12, 1), date(2023, 12, 31)
    )
    assert analysis_month(date(2024, 1, 15)) == Period(
        date(2024, 1, 1), date(2024, 1, 31)
    )


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2024, 1, 2), date(2024, 1, 1))


def test_round_exact_matches_python_and_round_scaled_matches_numpy(spark):
    rng = Random(1)
    half_steps = [i / 200 for i in range(-400, 20_001)]
    adjacent_floats = [
        math.nextafter(x, direction)
        for x in half_steps
        for direction in (-math.inf, math.inf)
    ]
    values = [
        *half_steps,
        *adjacent_floats,
        *(rng.uniform(0, 100) for _ in range(20_000)),
    ]
    df = spark.createDataFrame(pd.DataFrame({"x": values}))
    actual = df.select(round_exact("x"), round_scaled(col("x"))).collect()
    assert actual == [(round(value, 2), np.round(value, 2)) for value in values]


def test_integer_mean_truncates_and_floor_to_multiple_rounds_down(spark):
    values = [(1, 3000), (1, 3001), (2, -1), (2, -2), (3, None)]
    df = spark.createDataFrame(values, "k int, x long")
    actual = (
        df.groupBy("k")
        .agg(integer_mean("x"), F.min(floor_to_multiple("x", 500)))
        .collect()
    )
    assert sorted(actual) == [(1, 3000, 3000), (2, -1, -500), (3, None, None)]
