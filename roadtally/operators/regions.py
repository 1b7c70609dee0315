"""Clustering of occupied map grid cells, indexed by `cell_lat` and `cell_lon`."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    struct,
)

from roadtally.session import materialise

# Grid coordinates are offset to make them positive, then packed into one integer that sorts like
# (cell_lat, cell_lon). The odd offset prevents a single line, such as the prime meridian, from
# being a tile boundary in every pass.
_CELL_OFFSET = 2**30 // 3
_ROW_STRIDE = 2**31

_TILE_GROWTH = 16


def connected_regions(cells: DataFrame, tile_size: int = 512) -> DataFrame:
    """Add `region_lat` and `region_lon`: the minimum cell of each cell's connected component.

    Cells are adjacent if they share a side or corner. Edges are first resolved within square
    tiles, each in one task. Only edges that cross a tile boundary go on to the next pass, with
    tiles 16 times as wide. Task size is therefore bounded by geometry, and the whole earth takes
    at most four passes, whatever the shape of the regions.
    """
    cell_id = _encode_cell(col("cell_lat"), col("cell_lon"))
    labelled_df = materialise(cells.withColumn("region", cell_id))
    offsets = array(
        *(
            lit(offset).cast("long")
            for offset in (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)
        )
    )
    edges = materialise(
        labelled_df.select(
            col("region").alias("from_cell"), explode(offsets).alias("step")
        )
        .selectExpr("from_cell", "from_cell + step AS to_cell")
        .join(labelled_df.selectExpr("region AS to_cell"), "to_cell", "left_semi")
        .selectExpr("*", "from_cell AS from_region", "to_cell AS to_region")
    )
    while not edges.isEmpty():
        tile = _tile_id("from_cell", tile_size)
        same_tile = tile == _tile_id("to_cell", tile_size)
        merges = materialise(
            _merge_within_tiles(edges.where(same_tile).withColumn("tile", tile))
        )
        labelled_df = _relabel(labelled_df, "region", merges)
        cross_tile_edges = _relabel(edges.where(~same_tile), "from_region", merges)
        edges = materialise(_relabel(cross_tile_edges, "to_region", merges))
        tile_size *= _TILE_GROWTH
    return labelled_df.selectExpr(
        *cells.columns,
        f"region div {_ROW_STRIDE} - {_CELL_OFFSET} AS region_lat",
        f"region % {_ROW_STRIDE} - {_CELL_OFFSET} AS region_lon",
    )


def with_dominant_cell(
    visits: DataFrame,
    keys: Sequence[str],
    cell_lat: Column,
    cell_lon: Column,
    name: str,
) -> DataFrame:
    """Add column `name`: the id of the key's most visited cell in each visit's 3x3 neighbourhood.

    This groups visits to one location that straddles a grid line. Unlike `connected_regions` it is
    not transitive, so a key that covers a wide area still has many hubs. It shuffles only by
    `keys`, so the number of visits per key must be bounded.
    """
    cell_window = Window.partitionBy(*keys).orderBy("cell")
    popularity = struct(
        count("*").over(cell_window.rangeBetween(0, 0)).alias("visits"), "cell"
    )
    grid_row_maxima = (
        F.max("popularity").over(cell_window.rangeBetween(offset - 1, offset + 1))
        for offset in (-_ROW_STRIDE, 0, _ROW_STRIDE)
    )
    return (
        visits.withColumn("cell", _encode_cell(cell_lat, cell_lon))
        .withColumn("popularity", popularity)
        .select(*visits.columns, greatest(*grid_row_maxima)["cell"].alias(name))
    )


def _encode_cell(cell_lat: Column, cell_lon: Column) -> Column:
    return (cell_lat + _CELL_OFFSET) * _ROW_STRIDE + cell_lon + _CELL_OFFSET


def _tile_id(cell_col: str, size: int) -> Column:
    return expr(
        f"({cell_col} div {_ROW_STRIDE}) div {size} * {_ROW_STRIDE} + ({cell_col} % {_ROW_STRIDE}) div {size}"
    )


def _merge_within_tiles(edges: DataFrame) -> DataFrame:
    """Run union-find per tile and map each merged region to the smallest id in its component."""

    def merge_regions(tile_edges: pd.DataFrame) -> pd.DataFrame:
        regions, endpoints = np.unique(
            tile_edges[["from_region", "to_region"]], return_inverse=True
        )
        endpoints = endpoints.reshape(-1, 2)
        root = np.arange(len(regions))
        while (root[endpoints[:, 0]] != root[endpoints[:, 1]]).any():
            edge_roots = root[endpoints]
            np.minimum.at(root, edge_roots.max(axis=1), edge_roots.min(axis=1))
            while (root != root[root]).any():
                root = root[root]
        mapping = pd.DataFrame({"old": regions, "new": regions[root]})
        return mapping[mapping["old"] != mapping["new"]]

    return edges.groupBy("tile").applyInPandas(merge_regions, "old long, new long")


def _relabel(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined_df = df.join(merges.withColumnRenamed("old", column), column, "left")
    return joined_df.withColumn(column, coalesce("new", column)).drop("new")
