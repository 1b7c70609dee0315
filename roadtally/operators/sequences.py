"""Time series operators for skewed data, where one key may hold a large share of all rows.

A window partitioned by vehicle would sort that vehicle's history in one task. These operators
partition by key and time slot, and replicate only the rows near a slot boundary.

They take *points*: rows with a non-null `timestamp` that is unique within their key. Points are
built by aggregation, so rows are deduplicated before they are shuffled. As duplicates are rare,
that shuffles nearly all rows twice; `gather_slots` lets deduplication and windows share a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lag,
    last,
    lead,
    row_number,
    sequence,
    struct,
    when,
)

from roadtally.functions.clock import DAY, HOUR, MINUTE, interval, time_bucket
from roadtally.functions.filters import has_vehicle_and_timestamp
from roadtally.operators.skew import split_skewed_groups

SLOT_SECONDS_CONF = "spark.roadtally.slotSeconds"

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_VEHICLE_TIMESTAMP = ("vehicle_id", "timestamp")
_VEHICLE_SLOT = ("slot", "vehicle_id")

# An aggregate function that can merge its own partial results (sum, min or max), and its input.
AggSpec = tuple[Callable[[Column | str], Column], Column]


def slot_seconds(df: DataFrame, overlap: int = 0) -> int:
    """Return the slot width for an operation that looks `overlap` seconds around a point.

    The width does not affect results. Unless configured, it is derived from the number of shuffle
    partitions, which a cluster sizes to its data: a key with a third of a week's rows gets a slot
    for every third partition. It is capped at an hour and is otherwise at least `overlap`, so that
    no point is replicated to more than one other slot.
    """
    if width := df.sparkSession.conf.get(SLOT_SECONDS_CONF, None):
        return int(width)
    return min(max(3 * 7 * DAY // _shuffle_partitions(df), overlap, MINUTE), HOUR)


def _shuffle_partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    return int(
        conf.get(_INITIAL_PARTITIONS_CONF, None) or conf.get(_SHUFFLE_PARTITIONS_CONF)
    )


def with_slot(df: DataFrame, width: int) -> DataFrame:
    """Add `slot`, the index of the time bucket of `width` seconds that contains each row."""
    return df.withColumn("slot", time_bucket(width))


def build_aggregates(agg_specs: Mapping[str, AggSpec]) -> list[Column]:
    """Build the named expressions that aggregate each spec's input."""
    return [agg(value).alias(name) for name, (agg, value) in agg_specs.items()]


def merge_aggregates(agg_specs: Mapping[str, AggSpec]) -> list[Column]:
    """Build the expressions that merge partial aggregates from columns of the same names."""
    return [agg(name).alias(name) for name, (agg, _) in agg_specs.items()]


def slot_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by `slot` and `keys` and ordered by `timestamp`."""
    return Window.partitionBy("slot", *keys).orderBy("timestamp")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def earlier(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def max_per_timestamp(
    df: DataFrame, *, gathered_by: Sequence[str] = (), **values: Column
) -> DataFrame:
    """Deduplicate rows into points, taking each value's non-null maximum per vehicle and timestamp.

    For the output of `gather_slots`, pass its keys as `gathered_by`. Rows are then deduplicated per
    key without another shuffle, using a sort that later windows within a slot reuse.
    """
    if not gathered_by:
        grouped = _select_readings(df, _VEHICLE_TIMESTAMP, values).groupBy(
            *_VEHICLE_TIMESTAMP
        )
        return grouped.agg(*(F.max(name).alias(name) for name in values))
    dedup_keys = ["slot", *gathered_by, "timestamp"]
    dedup_window = Window.partitionBy(*dedup_keys).orderBy("timestamp")
    full_window = dedup_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_values = (F.max(name).over(full_window).alias(name) for name in values)
    return (
        _select_readings(df, dedup_keys, values)
        .select(*dedup_keys, *max_values, row_number().over(dedup_window).alias("copy"))
        .filter("copy = 1")
        .drop("copy")
    )


def _select_readings(
    df: DataFrame, keep: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Select `keep` and `values` from rows with a vehicle, a timestamp and any non-null value."""
    return (
        df.filter(has_vehicle_and_timestamp())
        .select(*keep, *(value.alias(name) for name, value in values.items()))
        .filter(" OR ".join(f"{name} IS NOT NULL" for name in values))
    )


def replicate_to_slots(
    points: DataFrame, width: int, before: int, after: int
) -> DataFrame:
    """Copy each point to every `slot` from `before` seconds earlier to `after` seconds later."""
    slots = sequence(time_bucket(width, shift=-before), time_bucket(width, shift=after))
    return points.withColumn("slot", explode(slots))


def gather_slots(
    df: DataFrame,
    keys: Sequence[str],
    values: Mapping[str, Column],
    *,
    before: int = 0,
    after: int = 0,
    into_series: Callable[[DataFrame], DataFrame] = lambda readings: readings,
) -> DataFrame:
    """Select `values`, apply `replicate_to_slots` and co-locate the rows of each key and `slot`.

    Pass the result to `max_per_timestamp`. If a vehicle has several keys, such as one per sensor,
    `into_series` produces a row for each. It runs after the shuffle, so the id and timestamp are
    shuffled only once.

    Skewed slots, such as from a shared id or a resend loop, must not overload a task. If there are
    any, they are deduplicated first and `into_series` runs before a repartition by slot and key.
    Skew is detected by sampling eagerly, so pass a DataFrame that is cheap to recompute.
    """
    width = slot_seconds(df, before + after)
    slotted_df = with_slot(df.filter(has_vehicle_and_timestamp()), width)
    non_skewed_df, skewed_df = split_skewed_groups(slotted_df, _VEHICLE_SLOT)
    readings = _select_readings(non_skewed_df, _VEHICLE_TIMESTAMP, values)
    # A slot's rows compress well, so without an explicit partition count Spark would pack more of
    # them into each task. Doubling the usual count leaves room for the remaining duplicates.
    num_partitions = 2 * _shuffle_partitions(df)
    if skewed_df is None:
        replicated_df = replicate_to_slots(readings, width, before, after)
        return into_series(replicated_df.repartition(num_partitions, *_VEHICLE_SLOT))
    readings = readings.unionByName(max_per_timestamp(skewed_df, **values))
    replicated_df = replicate_to_slots(readings, width, before, after)
    return into_series(replicated_df).repartition(num_partitions, "slot", *keys)


def with_previous(
    points: DataFrame, keys: Sequence[str], max_gap: int, columns: Sequence[str] = ()
) -> DataFrame:
    """Add `previous_timestamp` and `previous_<column>` from the key's preceding point.

    They are null if that point is more than `max_gap` seconds older. The result keeps its `slot`
    column and stays partitioned by it, so further windows within a slot need no shuffle.
    """
    replicated_df = replicate_to_slots(
        points, slot_seconds(points, max_gap), before=0, after=max_gap
    )
    return _with_neighbour(replicated_df, keys, max_gap, columns, "previous", lag)


def with_next(
    points: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    columns: Sequence[str] = (),
    *,
    gathered: bool = False,
) -> DataFrame:
    """Like `with_previous`, but add `next_timestamp` and `next_<column>` from the next point.

    Set `gathered` if the points were already partitioned by `gather_slots` with `before=max_gap`.
    """
    width = slot_seconds(points, max_gap)
    replicated_df = (
        points
        if gathered
        else replicate_to_slots(points, width, before=max_gap, after=0)
    )
    return _with_neighbour(replicated_df, keys, max_gap, columns, "next", lead)


def consecutive_pairs(
    points: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per pair of consecutive points of a key, regardless of the gap between them.

    The structs `low` (earlier point) and `high` (later point) hold `timestamp` and `columns`.
    """
    slotted_df = with_slot(points, slot_seconds(points))
    slotted_df = slotted_df.withColumn("high", struct("timestamp", *columns))
    pairs = slotted_df.select(
        *keys, lag("high").over(slot_window(keys)).alias("low"), "high"
    )
    slot_bounds = slotted_df.groupBy("slot", *keys).agg(
        F.min("high").alias("high"), F.max("high").alias("end")
    )
    previous_slot_end = lag("end").over(Window.partitionBy(*keys).orderBy("slot"))
    cross_slot_pairs = slot_bounds.select(*keys, previous_slot_end.alias("low"), "high")
    return pairs.unionByName(cross_slot_pairs).filter("low IS NOT NULL")


def _with_neighbour(
    replicated_df: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    columns: Sequence[str],
    prefix: str,
    offset_fn: Callable[[str], Column],
) -> DataFrame:
    window = slot_window(keys)
    shifted = {
        f"{prefix}_{name}": offset_fn(name).over(window)
        for name in ("timestamp", *columns)
    }
    within_max_gap = expr(f"abs(timestamp - {prefix}_timestamp)") <= interval(max_gap)
    return (
        replicated_df.withColumns(shifted)
        .filter(col("slot") == time_bucket(slot_seconds(replicated_df, max_gap)))
        .withColumns({name: when(within_max_gap, col(name)) for name in shifted})
    )


def with_last_known(
    points: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add `previous_<column>`: the key's last non-null value before each point, however old."""
    slotted_df = with_slot(points, slot_seconds(points))
    closing_values = slotted_df.groupBy(*keys, "slot").agg(
        *(
            expr(f"max_by({c}, if({c} IS NULL, NULL, timestamp)) AS {c}")
            for c in columns
        )
    )
    earlier_slots = earlier(Window.partitionBy(*keys).orderBy("slot"))
    opening_values = closing_values.select(
        *keys,
        "slot",
        *(last(c, ignorenulls=True).over(earlier_slots).alias(c) for c in columns),
    )
    # A slot's opening values have a null timestamp, so they sort before its points.
    earlier_points = earlier(slot_window(keys))
    previous = {
        f"previous_{c}": last(c, ignorenulls=True).over(earlier_points) for c in columns
    }
    return (
        slotted_df.unionByName(opening_values, allowMissingColumns=True)
        .withColumns(previous)
        .filter("timestamp IS NOT NULL")
        .drop("slot")
    )


def label_runs(
    points: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    *,
    same: str | None = None,
    ends_after: str | None = None,
    gathered: bool = False,
) -> DataFrame:
    """Flag the first point of each run with `starts_run` (gaps and islands).

    A run ends at a gap of more than `max_gap` seconds, where the column `same` changes, and after
    a point at which the column `ends_after` is true. With `same`, known single-point runs are
    flagged `alone`. Whole runs may be filtered out before the rest are summarised.
    `near_slot_end` flags points close enough to a later slot for their run to continue into it.

    Set `gathered` if the points were already partitioned by `gather_slots` with `after=max_gap`.
    """
    width = slot_seconds(points, max_gap)
    replicated_df = (
        points
        if gathered
        else replicate_to_slots(points, width, before=0, after=max_gap)
    )
    starts_run = col("previous_timestamp").isNull()
    if same:
        replicated_df = replicated_df.withColumn(
            "upcoming", lead(same).over(slot_window(keys))
        )
        starts_run |= ~col(same).eqNullSafe(col(f"previous_{same}"))
    if ends_after:
        starts_run |= col(f"previous_{ends_after}").eqNullSafe(True)
    lag_cols = [name for name in (same, ends_after) if name]
    flagged_df = _with_neighbour(
        replicated_df, keys, max_gap, lag_cols, "previous", lag
    )
    near_slot_end = time_bucket(width, shift=max_gap) > col("slot")
    flagged_df = flagged_df.withColumns(
        {"starts_run": starts_run, "near_slot_end": near_slot_end}
    )
    if not same:
        return flagged_df
    return flagged_df.withColumn(
        "alone", expr(f"starts_run AND (upcoming != {same}) IS TRUE")
    )


def aggregate_partial_runs(
    labelled_df: DataFrame,
    keys: Sequence[str],
    agg_specs: Mapping[str, AggSpec],
    keep: Column | None = None,
) -> DataFrame:
    """Aggregate each labelled run into one segment per slot. A run's segments share `run`.

    An aggregate may use `position`, which numbers a segment's points consecutively. The `keep`
    filter is applied only to segments that are known to be a complete run.
    """
    window = slot_window(keys)
    run_cols = {
        "run": expr("max(if(starts_run, timestamp, NULL))").over(
            cumulative_window(window)
        ),
        "position": row_number().over(window),
        "ends_slot": lead("timestamp").over(window).isNull() & col("near_slot_end"),
    }
    segments = (
        labelled_df.withColumns(run_cols)
        .groupBy("slot", *keys, "run")
        .agg(
            F.min("timestamp").alias("start_time"),
            F.max("timestamp").alias("end_time"),
            (F.max("ends_slot") | col("run").isNull()).alias("at_edge"),
            *build_aggregates(agg_specs),
        )
    )
    if keep is not None:
        segments = segments.filter(col("at_edge") | keep)
    # A segment with a null `run` continues a run from an earlier slot. That can involve only a
    # slot's first and last segments, so only those share a window partition across a key's slots.
    edge_window = Window.partitionBy(*keys, when(~col("at_edge"), col("slot")))
    run_id = F.max("run").over(cumulative_window(edge_window.orderBy("start_time")))
    return segments.withColumn("run", run_id).drop("slot", "at_edge")


def summarise_runs(
    labelled_df: DataFrame,
    keys: Sequence[str],
    agg_specs: Mapping[str, AggSpec],
    keep: Column | None = None,
) -> DataFrame:
    """Return `keys`, `start_time`, `end_time` and the aggregates of each run matching `keep`."""
    runs = (
        aggregate_partial_runs(labelled_df, keys, agg_specs, keep)
        .groupBy(*keys, col("run").alias("start_time"))
        .agg(F.max("end_time").alias("end_time"), *merge_aggregates(agg_specs))
    )
    return runs if keep is None else runs.filter(keep)
