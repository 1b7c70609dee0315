"""Aggregations over the time window before or after each event, without a range join.

Time is bucketed into slots as wide as the window. Any window is then a suffix of one slot plus a
prefix of the next, and both are running aggregates shared by all events in a slot.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, inline, lit, struct

from roadtally.functions.clock import (
    MICROS_PER_SECOND,
    epoch_micros,
    interval,
    time_bucket,
)
from roadtally.operators.bloom import bloom_semi_join
from roadtally.operators.reshape import union_by_name
from roadtally.operators.sequences import AggSpec, merge_aggregates, cumulative_window
from roadtally.operators.skew import salted_join
from roadtally.session import materialise


def aggregate_lookback(
    events: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    seconds: int,
    agg_specs: Mapping[str, AggSpec],
) -> DataFrame:
    """Aggregate `df` over the `seconds` up to each distinct key and `timestamp` in `events`.

    Both bounds are inclusive. An aggregate is null if the window has no values for it. `df` is read
    once, and only rows in or near a window are shuffled.
    """
    slot = time_bucket(seconds)
    micros = epoch_micros()
    # Prefixes accumulate forwards from the slot's start, suffixes backwards from its end.
    prefix_key = _lookup_key(slot, 1, micros)
    suffix_key = _lookup_key(slot - 1, -1, micros - seconds * MICROS_PER_SECOND)
    scan_keys = [*keys, "slot", "direction"]
    probes = events.select(*keys, "timestamp", inline(array(prefix_key, suffix_key)))
    agg_inputs = (value.alias(name) for name, (_, value) in agg_specs.items())
    probed_slots = probes.select(*scan_keys).distinct()
    slotted_df = df.select(*keys, slot.alias("slot"), "timestamp", *agg_inputs)
    candidates = materialise(bloom_semi_join(slotted_df, probes, [*keys, "slot"]))
    values = salted_join(candidates, probed_slots, [*keys, "slot"])
    values = values.select(
        *scan_keys, (micros * col("direction")).alias("place"), *agg_specs
    )
    merge_aggs = merge_aggregates(agg_specs)
    running_window = cumulative_window(Window.partitionBy(*scan_keys).orderBy("place"))
    return (
        union_by_name([probes, values])
        .groupBy(*scan_keys, "place")
        .agg(F.max("timestamp").alias("timestamp"), *merge_aggs)
        .withColumns(
            {
                name: agg(name).over(running_window)
                for name, (agg, _) in agg_specs.items()
            }
        )
        .filter("timestamp IS NOT NULL")
        .groupBy(*keys, "timestamp")
        .agg(*merge_aggs)
    )


def labels_before(
    events: DataFrame, df: DataFrame, keys: Sequence[str], label_col: str, seconds: int
) -> DataFrame:
    """Return one row per event and distinct label in `[timestamp - seconds, timestamp]`."""
    candidates = _with_labels_around(events, df, keys, label_col, seconds, direction=-1)
    return candidates.filter(
        (col("first_here") <= col("timestamp"))
        | (col("last_beside") >= col("timestamp") - interval(seconds))
    ).select(*events.columns, label_col)


def labels_after(
    events: DataFrame, df: DataFrame, keys: Sequence[str], label_col: str, seconds: int
) -> DataFrame:
    """Return one row per event and distinct label in `(timestamp, timestamp + seconds]`."""
    candidates = _with_labels_around(events, df, keys, label_col, seconds, direction=1)
    return candidates.filter(
        (col("last_here") > col("timestamp"))
        | (col("first_beside") <= col("timestamp") + interval(seconds))
    ).select(*events.columns, label_col)


def _lookup_key(slot: Column, direction: int, micros: Column) -> Column:
    order = micros * direction
    return struct(
        slot.alias("slot"), lit(direction).alias("direction"), order.alias("place")
    )


def _with_labels_around(
    events: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    seconds: int,
    direction: int,
) -> DataFrame:
    """Join events to each label's first and last timestamp in the same and the adjacent slot."""
    slot = time_bucket(seconds)
    label_bounds = (
        df.filter(col(label_col).isNotNull())
        .withColumn("step", explode(array(lit(0), lit(direction))))
        .groupBy(*keys, (slot - col("step")).alias("slot"), label_col)
        .agg(
            expr("min(timestamp) FILTER (WHERE step = 0) AS first_here"),
            expr("max(timestamp) FILTER (WHERE step = 0) AS last_here"),
            expr("min(timestamp) FILTER (WHERE step != 0) AS first_beside"),
            expr("max(timestamp) FILTER (WHERE step != 0) AS last_beside"),
        )
    )
    return salted_join(events.withColumn("slot", slot), label_bounds, [*keys, "slot"])
