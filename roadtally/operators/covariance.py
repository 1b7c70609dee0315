"""Pairwise means, variances and covariances over the rows where both columns are finite.

Fourteen columns would need over a thousand built-in aggregation buffers, far more than Spark's
codegen compiles into one function. Instead, each Arrow batch is reduced with a few matrix products
and Spark merges the partial aggregates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from roadtally.operators.histograms import pooled_mean
from roadtally.session import create_small_df
from roadtally.sources.schemas import REAL, TEXT, WHOLE, columns

_PAIR = ["column_a", "column_b"]
_PAIR_COUNT_SCHEMA = columns(column_a=TEXT, column_b=TEXT, readings=WHOLE)


def pairwise_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute moments for each ordered pair (`column_a`, `column_b`), including self-pairs.

    `readings` counts the rows where both are finite. Over those rows, `mean_a` and `mean_b` are the
    means, `squares_a` and `squares_b` are the sums of squared deviations (exactly 0 for a constant
    column), and `products` is the sum of cross-products of the deviations. These statistics are
    null when `readings` is 0.
    """
    zero_counts = [(a, b, 0) for a in cols for b in cols]
    all_pairs = create_small_df(df.sparkSession, zero_counts, _PAIR_COUNT_SCHEMA)
    partial_moments = (
        _moments_per_partition(
            df.selectExpr(*(f"double({name})" for name in cols)), list(cols)
        )
        .unionByName(all_pairs, allowMissingColumns=True)
        .withColumns(
            {f"pooled_{side}": pooled_mean(f"mean_{side}", _PAIR) for side in "ab"}
        )
    )

    def merge_moment(moment_col: str, x: str, y: str) -> Column:
        correction = f"readings * (mean_{x} - pooled_{x}) * (mean_{y} - pooled_{y})"
        is_constant = f"min(low_{x}) = max(high_{x}) OR min(low_{y}) = max(high_{y})"
        return expr(
            f"if({is_constant}, 0D, sum({moment_col} + {correction})) AS {moment_col}"
        )

    return partial_moments.groupBy(*_PAIR).agg(
        F.sum("readings").alias("readings"),
        F.max("pooled_a").alias("mean_a"),
        F.max("pooled_b").alias("mean_b"),
        merge_moment("squares_a", "a", "a"),
        merge_moment("squares_b", "b", "b"),
        merge_moment("products", "a", "b"),
    )


def _moments_per_partition(df: DataFrame, cols: list[str]) -> DataFrame:
    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Entry [a, b] of each matrix describes column a over the rows where b is also finite.
        count, sums, squares, products = np.zeros((4, len(cols), len(cols)))
        mins, maxs = np.full((2, len(cols), len(cols)), np.nan)
        shift = np.full(len(cols), np.nan)
        for batch in batches:
            values = np.array(
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            )
            is_finite = np.isfinite(values)
            values[~is_finite] = np.nan
            for b in np.flatnonzero(is_finite.any(axis=1)):
                paired_values = np.compress(is_finite[b], values, axis=1)
                mins[:, b] = np.fmin(mins[:, b], np.fmin.reduce(paired_values, axis=1))
                maxs[:, b] = np.fmax(maxs[:, b], np.fmax.reduce(paired_values, axis=1))
                # Shift by a typical value to avoid catastrophic cancellation in the sum of squares.
                if np.isnan(shift[b]):
                    shift[b] = np.median(paired_values[b])
            shifted = np.where(is_finite, values - shift[:, None], 0)
            mask = is_finite.astype(float)
            count += mask @ mask.T
            sums += shifted @ mask.T
            squares += shifted**2 @ mask.T
            products += shifted @ shifted.T
        shifted_mean = sums / np.maximum(count, 1)
        mean = shift[:, None] + shifted_mean
        stats = {
            "mean": mean,
            "squares": squares - sums * shifted_mean,
            "low": mins,
            "high": maxs,
        }
        a, b = np.nonzero(count)
        yield pa.record_batch(
            {
                "column_a": pa.array(cols).take(a),
                "column_b": pa.array(cols).take(b),
                "readings": count[a, b].astype(np.int64),
                "products": (products - sums * shifted_mean.T)[a, b],
                **{f"{stat}_a": matrix[a, b] for stat, matrix in stats.items()},
                **{f"{stat}_b": matrix[b, a] for stat, matrix in stats.items()},
            }
        )

    stat_cols = [
        f"{stat}_{side}" for side in "ab" for stat in ("mean", "squares", "low", "high")
    ]
    stats_schema = columns(**dict.fromkeys(["products", *stat_cols], REAL))
    return df.mapInArrow(
        aggregate_batches, StructType([*_PAIR_COUNT_SCHEMA, *stats_schema])
    )
