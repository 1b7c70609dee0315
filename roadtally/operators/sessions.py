"""Gap-based sessionisation of each key's rows.

Rows within one slot as wide as the gap belong to the same session, so they are pre-aggregated
before the shuffle. Each key then sorts one span per slot, so the sort is bounded by the time range
rather than the key's row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, make_interval, session_window

from roadtally.functions.clock import time_bucket
from roadtally.operators.sequences import AggSpec, merge_aggregates, build_aggregates


def sessionise(
    df: DataFrame, keys: Sequence[str], max_gap: int, agg_specs: Mapping[str, AggSpec]
) -> DataFrame:
    """Split at gaps over `max_gap` seconds; return `start_time`, `end_time` and the aggregates."""
    return merge_spans(
        aggregate_slot_spans(df, keys, max_gap, agg_specs), keys, max_gap, agg_specs
    )


def aggregate_slot_spans(
    df: DataFrame, keys: Sequence[str], max_gap: int, agg_specs: Mapping[str, AggSpec]
) -> DataFrame:
    """Compute the time span and aggregates per key and slot of `max_gap` seconds."""
    bounds = [
        F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"),
    ]
    slot = time_bucket(max_gap).alias("span")
    return (
        df.groupBy(*keys, slot).agg(*bounds, *build_aggregates(agg_specs)).drop("span")
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    agg_specs: Mapping[str, AggSpec],
) -> DataFrame:
    """Merge a key's spans or existing sessions that overlap or are at most `max_gap` apart."""
    duration = expr("cast(end_time - start_time AS decimal(18, 6))")
    session_timeout = make_interval(secs=duration + max_gap)
    bounds = [
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
    ]
    return (
        spans.groupBy(*keys, session_window("start_time", session_timeout))
        .agg(*bounds, *merge_aggregates(agg_specs))
        .drop("session_window")
    )
