"""Union and unpivot helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from roadtally.functions.numeric import is_finite
from roadtally.sources.schemas import Feed


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_feeds(
    feeds: Mapping[Feed, DataFrame], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to each feed and union the results, with the feed's name in `source`."""
    return union_by_name(
        transform(df).select(lit(feed.name).alias("source"), "*")
        for feed, df in feeds.items()
    )


def melt(
    df: DataFrame, ids: Sequence[Column | str], columns: Sequence[str], var_name: str
) -> DataFrame:
    """Unpivot numeric `columns` into `var_name` (the column name) and `value` (a double)."""
    pairs = ", ".join(f"'{name}', double({name})" for name in columns)
    return df.select(*ids, *columns).select(
        *df.select(*ids).columns,
        expr(f"stack({len(columns)}, {pairs}) AS ({var_name}, value)"),
    )


def melt_finite(
    df: DataFrame,
    ids: Sequence[Column | str],
    columns: Sequence[str],
    var_name: str = "sensor",
) -> DataFrame:
    """Unpivot with `melt` and drop null, NaN and infinite values."""
    return melt(df, ids, columns, var_name).filter(is_finite("value"))
