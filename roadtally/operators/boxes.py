"""Multidimensional range join of points to bounding boxes of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, explode, expr, lit

from roadtally.operators.bloom import bloom_semi_join
from roadtally.session import materialise

# Integer columns along which box extents scale together. Each maps to an n >= 1 such that a typical
# box is somewhat smaller than 2**n. These settings affect performance only, not results.
Axes = Mapping[str, int]


def join_points_to_boxes(
    points: DataFrame, boxes: DataFrame, axis_groups: Sequence[Axes]
) -> DataFrame:
    """Join each point to every box whose `low` and `high` structs contain it on all axes.

    Each axis group has a hierarchical grid whose cells are 16 times wider at each level. A box is
    indexed at the finest levels where it overlaps at most two cells per axis, and a point probes
    its own cell at every level in use. Large boxes are therefore replicated no more than small
    ones, and a point is only compared with boxes within about one box width. Coarser levels are
    sparse, so a Bloom filter on their cells prunes most probes before the shuffle.
    """
    shifts = {
        axis: f"least({bits} + 4 * levels[{group_index}], 63)"
        for group_index, axes in enumerate(axis_groups)
        for axis, bits in axes.items()
    }
    has_valid_bounds = " AND ".join(f"low.{axis} <= high.{axis}" for axis in shifts)
    indexed_boxes = materialise(
        boxes.filter(has_valid_bounds).withColumn(
            "levels", expr(_grid_levels_sql(axis_groups))
        )
    )
    # Each group has at most 17 levels, which bounds the rows collected to the driver.
    used_levels = [
        lit(levels) for (levels,) in indexed_boxes.select("levels").distinct().collect()
    ]
    probes = points.withColumn(
        "levels", explode(array(*used_levels).cast("array<array<int>>"))
    )
    for axis, shift in shifts.items():
        cell_range = f"sequence(shiftright(low.{axis}, {shift}), shiftright(high.{axis}, {shift}))"
        indexed_boxes = indexed_boxes.withColumn(
            f"{axis}_cell", explode(expr(cell_range))
        )
        probes = probes.withColumn(f"{axis}_cell", expr(f"shiftright({axis}, {shift})"))
    join_keys = ["levels", *(f"{axis}_cell" for axis in shifts)]
    is_inside = " AND ".join(
        f"{axis} BETWEEN low.{axis} AND high.{axis}" for axis in shifts
    )
    is_coarse = array_max("levels") > 0
    coarse_probes = bloom_semi_join(
        probes.filter(is_coarse), indexed_boxes.filter(is_coarse), join_keys
    )
    return (
        probes.filter(~is_coarse)
        .union(coarse_probes)
        .join(indexed_boxes, join_keys)
        .filter(is_inside)
        .drop(*join_keys)
    )


def _grid_levels_sql(axis_groups: Sequence[Axes]) -> str:
    """Build SQL for a box's grid level in each axis group.

    The level is the smallest n such that the box crosses at most 16**n level-0 cell boundaries.
    """
    levels = []
    for axes in axis_groups:
        crossings = (
            f"shiftright(high.{a}, {n}) - shiftright(low.{a}, {n})"
            for a, n in axes.items()
        )
        max_crossings = f"greatest(1L, {', '.join(crossings)})"
        levels.append(f"if({max_crossings} = 1, 0, length(hex({max_crossings} - 1)))")
    return f"array({', '.join(levels)})"
