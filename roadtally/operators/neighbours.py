"""Exact k nearest neighbours in low dimensions, without comparing all pairs.

Each group's space is recursively split at quantiles until no cell holds more than `cell_size`
positions. A query point is first searched in its own cell, which bounds its search radius, and
then only in the cells within that radius.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_size,
    broadcast,
    col,
    count,
    explode_outer,
    expr,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    when,
)

from roadtally.operators.reshape import union_by_name
from roadtally.operators.skew import salted_join
from roadtally.session import materialise

_CELL = ["group", "cell"]

# A level's splits take about 100 bytes per cell. They are broadcast up to this many cells.
_MAX_BROADCAST_CELLS = 100_000

# Search radii are widened slightly, so that rounding never excludes a neighbour on the boundary.
_DISTANCE_TOLERANCE_FACTOR = 1 + 1e-9

# Distances are computed for this many query points at a time.
_BLOCK_SIZE = 64


def nearest_neighbours(
    points: DataFrame, dimensions: int, k: int, cell_size: int = 1024
) -> DataFrame:
    """Find each point's `k` nearest other points in its group by Euclidean distance.

    `points` has the columns `group`, `id` (a string, unique in its group) and `position` (an array
    of `dimensions` finite doubles). The result has `group`, `id`, `rank` (from 1), `neighbour_id`
    and `distance`. Ties are broken by id.
    """
    # `position` is a join key below, so it must be computed once to be bit-identical on both sides.
    points = materialise(points)
    # Of the points that share a position, only the first k + 1 can be neighbours. The first is
    # used as the query point for all of them.
    duplicate_rank = row_number().over(
        Window.partitionBy("group", "position").orderBy("id")
    )
    candidates = materialise(
        points.withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
        .selectExpr("*", "'' AS cell", "double('inf') AS radius")
    )
    levels = []
    while (splits := _find_cell_splits(candidates, dimensions, cell_size)) is not None:
        levels.append(splits)
        candidates = materialise(_assign_child_cells(candidates, splits))

    queries = candidates.filter("copy = 1")
    matches = _search(queries, candidates, k + 1)
    if levels:
        matches = materialise(matches)
        max_distance = when(count("*") > k, F.max("distance")).alias("farthest")
        bounded = queries.join(
            matches.groupBy("group", "id").agg(max_distance), ["group", "id"]
        )
        bounded = bounded.withColumn(
            "radius", least("radius", col("farthest") * _DISTANCE_TOLERANCE_FACTOR)
        )
        probes = _find_other_cells_in_radius(bounded, levels, dimensions)
        matches = matches.unionByName(_search(probes, candidates, k + 1))

    distance_window = Window.partitionBy("group", "id").orderBy(
        "distance", "neighbour_id"
    )
    nearest = (
        matches.withColumn("place", row_number().over(distance_window))
        .filter(col("place") <= k + 1)
        .groupBy("group", "id")
        .agg(
            expr("sort_array(collect_list(struct(distance, neighbour_id))) AS nearest")
        )
        .join(queries, ["group", "id"])
        .select("group", "position", "nearest")
    )
    neighbours_expr = (
        f"slice(filter(nearest, other -> other.neighbour_id != id), 1, {k})"
    )
    return (
        salted_join(points, nearest, ["group", "position"])
        .selectExpr("group", "id", f"posexplode({neighbours_expr}) AS (place, other)")
        .selectExpr(
            "group", "id", "place + 1L AS rank", "other.neighbour_id", "other.distance"
        )
    )


def _find_cell_splits(
    candidates: DataFrame, dimensions: int, cell_size: int
) -> DataFrame | None:
    """Return each oversized cell's highest-variance `axis`, split points (`cuts`) and `diameter`.

    Return None if no cell exceeds `cell_size`.
    """
    axis_stats = [
        f"struct(stddev_pop(position[{axis}]) AS spread,"
        f" max(position[{axis}]) - min(position[{axis}]) AS width, {axis} AS axis,"
        f" min(position[{axis}]) AS low, max(position[{axis}]) AS high,"
        f" percentile_approx(position[{axis}], array(0.25, 0.5, 0.75), 100) AS quartiles)"
        for axis in range(dimensions)
    ]
    # A split at the minimum would separate nothing, so such a quartile is moved to the midpoint.
    midpoint = "widest.low + widest.width / 2"
    split_cases = (
        f"CASE WHEN q > widest.low THEN q WHEN {midpoint} > widest.low THEN {midpoint}"
    )
    splits = materialise(
        candidates.filter("copy = 1")
        .groupBy(*_CELL)
        .agg(
            count("*").alias("positions"),
            expr(f"array({', '.join(axis_stats)}) AS axes"),
        )
        .filter(col("positions") > cell_size)
        .withColumn("widest", array_max("axes"))
        .selectExpr(
            *_CELL,
            "widest.axis",
            f"transform(widest.quartiles, q -> {split_cases} ELSE widest.high END) AS cuts",
            "sqrt(aggregate(axes, 0D, (sum, a) -> sum + a.width * a.width)) AS diameter",
        )
        .withColumn("cuts", sort_array(array_distinct("cuts")))
    )
    num_oversized_cells = splits.count()
    if not num_oversized_cells:
        return None
    return broadcast(splits) if num_oversized_cells <= _MAX_BROADCAST_CELLS else splits


def _assign_child_cells(candidates: DataFrame, splits: DataFrame) -> DataFrame:
    """Append the child index to each split `cell` and cap `radius` at the parent's diameter."""
    child_cell = "concat(cell, size(filter(cuts, cut -> cut <= position[axis])))"
    updates = {
        "cell": expr(f"if(cuts IS NULL, cell, {child_cell})"),
        "radius": least("radius", col("diameter") * _DISTANCE_TOLERANCE_FACTOR),
    }
    return (
        candidates.join(splits, _CELL, "left")
        .withColumns(updates)
        .select(*candidates.columns)
    )


def _find_other_cells_in_radius(
    queries: DataFrame, levels: list[DataFrame], dimensions: int
) -> DataFrame:
    """Traverse the tree to find every other cell within each query point's radius.

    `gaps` holds the per-axis distance from the query point to the cell being probed.
    """
    query_cols = ["group", "id", "position", "radius", "home"]
    probes = queries.withColumnRenamed("cell", "home").selectExpr(
        *query_cols, "'' AS cell", f"array_repeat(0D, {dimensions}) AS gaps"
    )
    gap_expr = "greatest(gap, get(cuts, child - 1) - position[i], position[i] - get(cuts, child))"
    for splits in levels:
        probes = (
            probes.join(splits, _CELL, "left")
            .withColumn("child", explode_outer(sequence(lit(0), array_size("cuts"))))
            .selectExpr(
                *query_cols,
                "if(child IS NULL, cell, concat(cell, child)) AS cell",
                f"transform(gaps, (gap, i) -> if(i = axis, {gap_expr}, gap)) AS gaps",
            )
            .filter(
                "sqrt(aggregate(gaps, 0D, (sum, gap) -> sum + gap * gap)) <= radius"
            )
        )
    return probes.filter("cell != home")


def _search(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Find each query point's `k` nearest candidates in its `cell` and within its `radius`."""

    def search_cell(table: pa.Table) -> pa.Table:
        candidate_rows = table.filter(table["radius"].is_null()).sort_by("id")
        query_rows = table.filter(table["radius"].is_valid())
        dimensions = len(table["position"][0])
        targets, origins = (
            side["position"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, dimensions)
            .T
            for side in (candidate_rows, query_rows)
        )
        radii = query_rows["radius"].to_numpy()
        matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for start in range(
            0, len(query_rows) if len(candidate_rows) else 0, _BLOCK_SIZE
        ):
            block = slice(start, start + _BLOCK_SIZE)
            sq_dist = sum(
                np.subtract.outer(*axis) ** 2
                for axis in zip(origins[:, block], targets)
            )
            distances = np.sqrt(sq_dist)
            # Candidates are sorted by id and `argmin` takes the first, so ties are broken by id.
            for _ in range(min(k, len(candidate_rows))):
                nearest = np.arange(len(distances)), distances.argmin(axis=1)
                mask = distances[nearest] <= radii[block]
                matches.append(
                    (
                        start + nearest[0][mask],
                        nearest[1][mask],
                        distances[nearest][mask],
                    )
                )
                distances[nearest] = np.inf
        query_idx, candidate_idx, distance = map(np.concatenate, zip(*matches))
        return (
            query_rows.select(["group", "id"])
            .take(query_idx)
            .append_column("neighbour_id", candidate_rows["id"].take(candidate_idx))
            .append_column("distance", pa.array(distance))
        )

    columns = [*_CELL, "id", "position"]
    group_type = candidates.schema["group"].dataType.simpleString()
    schema = f"group {group_type}, id string, neighbour_id string, distance double"
    combined_df = union_by_name(
        [queries.select(*columns, "radius"), candidates.select(*columns)]
    )
    return combined_df.groupBy(*_CELL).applyInArrow(search_cell, schema)
