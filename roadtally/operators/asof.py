"""As-of joins that match each event to the closest point in another time series.

Events and points are unioned and sorted within time slots, so the cost is linear in the row count
even for a hot key with thousands of points within the tolerance of every event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from roadtally.functions.clock import interval
from roadtally.operators.reshape import union_by_name
from roadtally.operators.sequences import replicate_to_slots, slot_seconds, with_slot
from roadtally.operators.skew import with_salt


def asof_join_backward(
    events: DataFrame, points: DataFrame, join_keys: Sequence[str], tolerance: int
) -> DataFrame:
    """Add `match`: the key's latest point at or up to `tolerance` seconds before the event.

    `match` is a struct of the point's non-key columns, or null if no point matches. Events may
    contain any number of duplicates and may have null keys or timestamps.
    """
    slot_width = slot_seconds(points, tolerance)
    replicated_df = replicate_to_slots(
        _pack_points(points, join_keys), slot_width, before=0, after=tolerance
    )
    combined_df = union_by_name(
        with_salt(with_slot(events, slot_width), replicated_df, [*join_keys, "slot"])
    )
    latest_point = expr(_previous_point_sql(["slot", *join_keys, "lane"]))
    return _select_events_with_match(
        combined_df.withColumn("match", latest_point), events.columns, tolerance
    )


def asof_join_nearest(
    events: DataFrame, points: DataFrame, join_keys: Sequence[str], tolerance: int
) -> DataFrame:
    """Like `asof_join_backward`, but match the nearest point in either direction.

    Events must be distinct. Ties resolve to the earlier point.
    """
    slot_width = slot_seconds(points, 2 * tolerance)
    replicated_df = replicate_to_slots(
        _pack_points(points, join_keys), slot_width, before=tolerance, after=tolerance
    )
    partition_cols = ["slot", *join_keys]
    is_next_closer = (
        "before IS NULL OR after.timestamp - timestamp < timestamp - before.timestamp"
    )
    matched_df = (
        union_by_name([with_slot(events, slot_width), replicated_df])
        .selectExpr(
            "*",
            f"{_previous_point_sql(partition_cols)} AS before",
            f"{_next_point_sql(partition_cols)} AS after",
        )
        .withColumn("match", expr(f"if({is_next_closer}, after, before)"))
    )
    return _select_events_with_match(matched_df, events.columns, tolerance)


def _pack_points(points: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    point = struct(*(name for name in points.columns if name not in join_keys))
    return points.select(*join_keys, "timestamp", point.alias("point"))


def _window_spec_sql(partition_cols: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(partition_cols)} ORDER BY timestamp, point IS NULL"


def _previous_point_sql(partition_cols: Sequence[str]) -> str:
    return f"last(point) IGNORE NULLS OVER ({_window_spec_sql(partition_cols)} ROWS UNBOUNDED PRECEDING)"


def _next_point_sql(partition_cols: Sequence[str]) -> str:
    return f"lead(point) IGNORE NULLS OVER ({_window_spec_sql(partition_cols)})"


def _select_events_with_match(
    df: DataFrame, event_cols: Sequence[str], tolerance: int
) -> DataFrame:
    within_tolerance = expr("abs(timestamp - match.timestamp)") <= interval(tolerance)
    match = when(within_tolerance, col("match")).alias("match")
    return df.filter("point IS NULL").select(*event_cols, match)
