"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from roadtally.session import materialise


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges `(a, b)`, return each `node` and its `root`, the smallest node in its component.

    Root nodes have no row of their own. Each iteration assigns every node its smallest neighbour as
    its parent and reconnects edges to their endpoints' parents, until only star graphs remain. The
    number of iterations is logarithmic in the length of the longest path.
    """
    while True:
        endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("neighbour")
        directed_df = materialise(
            edges_df.filter("a != b").select(*endpoints).distinct()
        )
        parents_df = materialise(
            directed_df.groupBy("node").agg(F.min("neighbour").alias("parent"))
        )
        joined_df = materialise(
            directed_df.join(parents_df, "node").join(
                parents_df.toDF("neighbour", "next"), "neighbour", "left"
            )
        )
        if joined_df.filter("neighbour != parent OR next IS NOT NULL").isEmpty():
            return parents_df.toDF("node", "root")
        edges_df = joined_df.selectExpr(
            "if(neighbour = parent, node, parent) AS a",
            "coalesce(next, neighbour) AS b",
        )
