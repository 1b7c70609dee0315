"""Bloom filters that prune a large table before a shuffle join with a much smaller one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

# Maximum number of 64-bit words in the filter, which bounds the broadcast size for any input. At
# four keys per word the false positive rate is 1%. There are no false negatives.
_WORDS = 2**22
_BITS_PER_KEY = 4


def bloom_semi_join(
    probe_df: DataFrame, build_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `probe_df` whose keys are in `build_df`, plus some false positives.

    `probe_df` is not shuffled. This is a blocked Bloom filter: all bits for a key are in one word,
    so a single lookup tests them.
    """
    return _apply_bloom_filter(probe_df, build_df, join_keys, "left_semi")


def bloom_anti_join(
    probe_df: DataFrame, build_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows of `probe_df` that `bloom_semi_join` filters out."""
    return _apply_bloom_filter(probe_df, build_df, join_keys, "left_anti")


def _apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = f"xxhash64({', '.join(join_keys)})"
    word_index = expr(f"pmod({key_hash}, {_WORDS})")
    bit_positions = (
        f"int(shiftright({key_hash}, {58 - 6 * n}) & 63)" for n in range(_BITS_PER_KEY)
    )
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_df = build_df.groupBy(word_index.alias("filter_word")).agg(
        bit_or(bitmask).alias("filter_bits")
    )
    all_bits_set = col("filter_bits").bitwiseAND(bitmask) == bitmask
    return probe_df.join(
        broadcast(bloom_df), (word_index == col("filter_word")) & all_bits_set, how
    )
