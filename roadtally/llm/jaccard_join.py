"""Exact Jaccard similarity self-join on word shingles, with near-duplicate clustering.

A set of n shingles must share at least T = ceil(threshold * n) of them with any matching set.

1. Index all shingles. Identical sets are deduplicated, and a set is pruned if fewer than T of its
   shingles occur elsewhere.
2. Apply prefix filtering: matching sets share one of the n - T + 1 rarest shingles of each. A set
   is assigned to one *block* per document that heads the posting list of such a shingle, so every
   matching pair shares a block.
3. Split blocks into *tiles* of bounded size, in which DivideSkip finds the sets with the required
   overlap.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from roadtally.llm.arrays import find_equal_runs, counts_to_offsets
from roadtally.llm.batches import Columns, to_valid_utf8
from roadtally.llm.components import connected_components
from roadtally.llm.jaccard_tile import Link, Tile
from roadtally.llm.postings import Postings, SharedPostings, find_shared_postings
from roadtally.llm.words import RollingHash, Words
from roadtally.session import materialise, unique_column_name

# `digest` identifies a shingle set. The last three columns are null unless the set is a match
# candidate: its shared shingles, how frequent they are, and its blocks in order of importance.
# `reach` is the maximum size of a matching set whose rarest shared shingle can be in that block.
_DOCUMENT_SCHEMA = """
    doc_id long, text_hash long, serial long, digest string, size long,
    shingles array<long>, typicality double, blocks array<struct<block: long, reach: long>>
"""
_LINK_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64(), "jaccard": pa.float64()})

# Per-set overhead, in shingles, so that very small sets also count toward the tile size limit.
_SET_OVERHEAD = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents by `shingle_words`-word shingles at a Jaccard `threshold`.

    Words are split on ASCII whitespace, with A-Z lowercased. Text shorter than `shingle_words`
    forms one shingle. Null or blank text has no shingles and never matches. `tile_shingles`
    limits the data per task and does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tile_shingles: int = 500_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle has at least one word, and a threshold lies in (0, 1]."
            )

    @property
    def ratio(self) -> Fraction:
        """The decimal threshold as an exact fraction, so pairs exactly at the threshold match."""
        return Fraction(str(self.threshold))


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` and `component_size`.

    `component_id` is the smallest id in the row's connected component, including its own. Rows
    with the same id are treated as separate documents. Rows with a null id are matched normally,
    and `component_id` is null only if every id in the component is null.
    """
    return _components(documents, similarity).selectExpr(
        "doc_id", "size AS n_shingles", "first.doc_id AS component_id", "component_size"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    Ties are broken by text hash. If rows have the same id and text, only one is kept.
    """
    key_col = unique_column_name()
    canonical_df = _components(documents, similarity).filter("own <=> first")
    canonical_df = canonical_df.select(array("doc_id", "text_hash").alias(key_col))
    # A single null-safe key lets the deduplication and the join share one shuffle of the texts.
    join_key = array(col("doc_id").cast("long"), xxhash64(to_valid_utf8("text")))
    deduplicated_df = documents.withColumn(key_col, join_key).dropDuplicates([key_col])
    return deduplicated_df.join(canonical_df, key_col, "left_semi").drop(key_col)


def similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the document-to-set mapping.

    Each set is identified by its smallest document id. The pairs have `left_id`, `right_id` and
    `jaccard` columns; the mapping has `doc_id` and `set_id`. A group of n near-duplicates produces
    about n * n / 2 pairs, so prefer `near_duplicate_groups` if only the groups are needed.
    """
    indexed_df = _index_documents(documents, similarity)
    sets = _deduplicate_sets(indexed_df)
    layout = _plan_cross_component_tiles(sets.withColumn("component", col("node")))
    edges = _search(layout, sets, similarity, Tile.all_links).distinct()
    set_ids = materialise(
        indexed_df.groupBy("digest").agg(F.min("doc_id").alias("set_id"))
    )
    node_set_ids = sets.join(set_ids, "digest").select("node", "set_id")
    pairs = edges.join(node_set_ids.toDF("a", "one"), "a").join(
        node_set_ids.toDF("b", "other"), "b"
    )
    ids = sort_array(array("one", "other"))
    return (
        pairs.select(ids[0].alias("left_id"), ids[1].alias("right_id"), "jaccard"),
        indexed_df.join(set_ids, "digest").select("doc_id", "set_id"),
    )


def _components(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's sort key (`own`) with its component's minimum key (`first`) and size.

    A cheap first pass finds most near-duplicates by comparing sets with the most typical set in
    their primary block. The second pass is exhaustive, but only compares sets that are still in
    different components. The cost of a very large group is therefore linear rather than quadratic.
    """
    indexed_df = _index_documents(documents, similarity)
    sets = _deduplicate_sets(indexed_df)
    anchor_edges = _search(
        _plan_anchor_tiles(sets), sets, similarity, Tile.spanning_links
    )
    labelled_sets = materialise(
        sets.join(
            anchor_edges.selectExpr("a AS node", "b AS anchor"), "node", "left"
        ).selectExpr(
            "node",
            "digest",
            "size",
            "blocks",
            "weight",
            "coalesce(anchor, node) AS component",
        )
    )
    edges = _search(
        _plan_cross_component_tiles(labelled_sets),
        sets,
        similarity,
        Tile.spanning_links,
    )
    component_roots = connected_components(edges).toDF("component", "root")
    set_roots = labelled_sets.join(component_roots, "component", "left")
    set_roots = materialise(
        set_roots.selectExpr("digest", "coalesce(root, component) AS root")
    )
    grouped_df = indexed_df.join(set_roots, "digest", "left").selectExpr(
        "doc_id",
        "text_hash",
        "size",
        "coalesce(string(root), digest) AS group",
        "struct(doc_id IS NULL AS unnamed, doc_id, text_hash) AS own",
    )
    group_stats = grouped_df.groupBy("group").agg(
        F.min("own").alias("first"), F.count("*").alias("component_size")
    )
    # Spark only applies skew join optimisation if neither side comes directly from an aggregate.
    return grouped_df.join(materialise(group_stats), "group")


def _index_documents(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index the shingles and return one `_DOCUMENT_SCHEMA` row per document."""
    width = similarity.shingle_words
    threshold = similarity.ratio

    def build_postings(batch: pa.RecordBatch) -> tuple[Postings, Columns]:
        serials = batch["serial"].to_numpy()
        sets = list(_shingle_sets(batch["text"], width))
        digests = [
            xxhash.xxh3_128_hexdigest(shingles) if len(shingles) else f"empty {serial}"
            for serial, shingles in zip(serials, sets)
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        _, unique_rows = np.unique(digests, return_index=True)
        hashes = np.concatenate([sets[row] for row in unique_rows])
        postings = Postings(
            hashes, np.repeat(serials[unique_rows], sizes[unique_rows]), routes=hashes
        )
        metadata = {name: batch[name] for name in ("doc_id", "text_hash", "serial")}
        return postings, metadata | {"digest": digests, "size": sizes}

    def build_index_columns(shared: SharedPostings, metadata: pa.Table) -> Columns:
        result = metadata.to_pydict()
        result |= {
            name: [None] * len(metadata)
            for name in ("shingles", "blocks", "typicality")
        }
        doc_order = np.argsort(shared.owners)
        for start, count in zip(*find_equal_runs(shared.owners[doc_order])):
            posting_idx = doc_order[start : start + count]
            row = shared.owners[posting_idx[0]] - result["serial"][0]
            size = result["size"][row]
            slack = count - math.ceil(threshold * size)
            if slack >= 0:
                prefix = posting_idx[
                    np.lexsort(
                        [shared.hashes[posting_idx], shared.lengths[posting_idx]]
                    )[: slack + 1]
                ]
                result["blocks"][row] = _assign_blocks(
                    shared.heads[prefix], size, int(count), threshold
                )
                result["shingles"][row] = np.sort(shared.hashes[posting_idx])
                result["typicality"][row] = (
                    np.log(shared.lengths[posting_idx]).sum() / size
                )
        return result

    return find_shared_postings(
        documents, build_postings, build_index_columns, _DOCUMENT_SCHEMA
    )


def _assign_blocks(
    posting_heads: np.ndarray, size: int, n_shared: int, threshold: Fraction
) -> list[tuple[int, int]]:
    """Return `(block, reach)` for each distinct posting list head of a set's prefix shingles."""
    blocks, first_positions, shingle_counts = np.unique(
        posting_heads, return_index=True, return_counts=True
    )
    block_order = np.argsort(-shingle_counts, kind="stable")
    return [
        (block, (n_shared - n_skipped) * (1 + threshold) // threshold - size)
        for block, n_skipped in zip(
            blocks[block_order].tolist(), first_positions[block_order].tolist()
        )
    ]


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = Words(texts, lower=True)
    widths = np.clip(words.counts, 1, width)
    text_idx, starts = words.windows(widths)
    hashes = RollingHash(words.hashes()).of(starts, starts + widths[text_idx])
    for shingles in np.split(
        hashes, counts_to_offsets(words.counts - widths + 1)[1:-1]
    ):
        shingles.sort()
        yield np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def _deduplicate_sets(indexed_df: DataFrame) -> DataFrame:
    """Return one row per distinct candidate set, identified by `node`."""
    set_columns = (
        first(name).alias(name) for name in ("size", "shingles", "blocks", "typicality")
    )
    sets = indexed_df.filter("shingles IS NOT NULL").groupBy("digest")
    sets = sets.agg(F.min("serial").alias("node"), *set_columns)
    return materialise(sets.withColumn("weight", F.size("shingles") + _SET_OVERHEAD))


def _plan_anchor_tiles(sets: DataFrame) -> _TileLayout:
    """Plan tiles that pair each set with the anchor of its primary block.

    The anchor is the block's most typical set, so it sorts first in every tile.
    """
    members = sets.selectExpr(
        "blocks[0].block AS block", "node", "node AS component", "weight", "typicality"
    )
    blocks = members.groupBy("block").agg(
        F.count("*").alias("components"),
        expr("min_by(node, struct(-typicality, node)) AS anchor"),
        lit(1).alias("probe_weight"),
        F.sum("weight").alias("rest_weight"),
    )
    return _TileLayout(members, blocks, is_probe=col("node") == col("anchor"))


def _plan_cross_component_tiles(labelled_sets: DataFrame) -> _TileLayout:
    """Plan tiles that, per block, pair each set outside the largest component with all others."""
    members = labelled_sets.select(
        inline("blocks"), "node", "component", "size", "weight"
    )
    block_stats = members.groupBy("block").agg(
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
        (F.min("component") < F.max("component")).alias("is_mixed"),
    )
    members = members.join(materialise(block_stats.filter("is_mixed")), "block")
    members = materialise(members.filter("reach >= smallest AND size <= farthest"))
    components = members.groupBy("block", "component").agg(
        F.sum("weight").alias("weight")
    )
    blocks = components.groupBy("block").agg(
        F.count("*").alias("components"),
        max_by("component", "weight").alias("largest"),
        (F.sum("weight") - F.max("weight")).alias("probe_weight"),
        F.max("weight").alias("rest_weight"),
    )
    return _TileLayout(members, blocks, is_probe=col("component") != col("largest"))


@dataclass(frozen=True)
class _TileLayout:
    """The comparisons required in each block: all pairs in which at least one member is a probe."""

    members: DataFrame
    blocks: DataFrame
    is_probe: Column

    def tiles(self, tile_shingles: int) -> DataFrame:
        """Hash each block's probes and non-probes into separate buckets and assign them to tiles.

        Each tile pairs a probe bucket with a higher-numbered bucket.
        """
        n_probe_buckets = ceil(2 * col("probe_weight") / tile_shingles)
        n_other_buckets = ceil(2 * col("rest_weight") / tile_shingles)
        node_hash = xxhash64("node")
        bucket = when(self.is_probe, pmod(node_hash, n_probe_buckets))
        bucket = bucket.otherwise(n_probe_buckets + pmod(node_hash, n_other_buckets))
        n_paired_buckets = when(
            self.is_probe, n_probe_buckets + n_other_buckets
        ).otherwise(n_probe_buckets)
        paired_bucket = explode(sequence(lit(0), n_paired_buckets - 1))
        return (
            self.members.join(
                materialise(self.blocks.filter("components > 1")), "block"
            )
            .select(
                "block",
                "node",
                "component",
                bucket.alias("part"),
                paired_bucket.alias("partner"),
            )
            .filter("part != partner")
            .withColumns(
                {"low": least("part", "partner"), "high": greatest("part", "partner")}
            )
            .drop("part", "partner")
        )


def _search(
    layout: _TileLayout,
    sets: DataFrame,
    similarity: SimilarityConfig,
    links_of: Callable[[Tile], Iterator[Link]],
) -> DataFrame:
    """Apply `links_of` to each tile and return the edges (`a`, `b`, `jaccard`) between components."""
    threshold = similarity.ratio

    def search_tile(members: pa.Table) -> pa.Table:
        edges = [edge._asdict() for edge in links_of(Tile(members, threshold))]
        return pa.Table.from_pylist(edges, _LINK_SCHEMA)

    return (
        layout.tiles(similarity.tile_shingles)
        .join(sets.select("node", "size", "shingles", "typicality"), "node")
        .groupBy("block", "low", "high")
        .applyInArrow(search_tile, "a long, b long, jaccard double")
    )
