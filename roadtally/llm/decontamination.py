"""Detect and remove benchmark contamination in training documents."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    xxhash64,
)

from roadtally.llm.arrays import to_list_array, interval_mask, enumerate_items
from roadtally.llm.batches import (
    Columns,
    with_arrow_columns,
    slice_by_size,
    to_valid_utf8,
)
from roadtally.llm.words import (
    ALPHANUMERIC,
    SPANS_TYPE,
    RollingHash,
    Words,
    replace_spans,
)
from roadtally.session import materialise, unique_column_name

_CONTAMINATION_FIELDS = "n_words", "n_hit", "hit_spans", "item_ids"

# Per-row overhead of the n-gram table, excluding text and ids: one hash and three offsets.
_BYTES_PER_NGRAM = 24


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2**26,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans` and `item_ids` columns describing benchmark matches.

    `benchmark` must have `item_id` and `text` columns. Words are runs of ASCII alphanumeric and
    non-ASCII characters, with A-Z lowercased. A document matches an item if it contains any
    `window` consecutive words of the item, or the whole item if it is shorter. Hash matches are
    verified against the actual words. Spans are in code points, and ids are distinct and sorted.

    The n-grams are broadcast in shards of about `shard_bytes`. Each additional shard requires
    another pass over the documents, which are not shuffled.

    Every row is returned and evaluated independently. Null text in either table has no words.
    Items with a null id produce matches but are not listed; duplicate item ids are listed once.
    """
    result_col = unique_column_name()
    annotated_df = _with_contamination(
        documents, benchmark, result_col, window, shard_bytes
    )
    return annotated_df.withColumns(
        {name: col(result_col)[name] for name in _CONTAMINATION_FIELDS}
    ).drop(result_col)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2**26,
) -> DataFrame:
    """Return the rows for which `find_contamination` reports no matches, unchanged."""
    result_col = unique_column_name()
    annotated_df = _with_contamination(
        documents, benchmark, result_col, window, shard_bytes
    )
    return annotated_df.filter(col(result_col)["n_hit"] == 0).drop(result_col)


def cut_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2**26,
) -> DataFrame:
    """Return all rows with `find_contamination` spans removed from `text`, preserving nulls."""

    def remove_spans(texts: pa.Array, spans: pa.ListArray) -> Columns:
        return {"text": replace_spans(texts, spans)}

    result_col = unique_column_name()
    annotated_df = _with_contamination(
        documents, benchmark, result_col, window, shard_bytes
    )
    inputs = make_valid_utf8("text"), col(result_col)["hit_spans"]
    return with_arrow_columns(annotated_df, remove_spans, "text string", *inputs).drop(
        result_col
    )


def _with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    result_col: str,
    window: int,
    shard_bytes: int,
) -> DataFrame:
    """Add `result_col`, a struct of `_CONTAMINATION_FIELDS` accumulated across all shards."""
    if window < 1:
        raise ValueError("A window has at least one word.")
    ids_type = f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
    ddl = f"{result_col} struct<n_words: long, n_hit: long, hit_spans: {SPANS_TYPE}, item_ids: {ids_type}>"
    previous_hits = array().cast(SPANS_TYPE), array().cast(ids_type)
    for shard_idx, shard in enumerate(
        _iter_shards(_extract_ngrams(benchmark, window), shard_bytes)
    ):
        broadcast_shard = documents.sparkSession.sparkContext.broadcast(shard)

        def scan_batch(*columns: pa.Array, broadcast_shard=broadcast_shard) -> Columns:
            return {result_col: _scan(*broadcast_shard.value, *columns)}

        input_df = materialise(documents) if shard_idx else documents
        documents = with_arrow_columns(
            input_df, scan_batch, ddl, to_valid_utf8("text"), *previous_hits
        )
        previous_hits = col(result_col)["hit_spans"], col(result_col)["item_ids"]
    return documents


def _extract_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct space-joined `ngram` with the `item_ids` that contain it."""
    lowered = translate(
        to_valid_utf8("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    words = regexp_extract_all(lowered, lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    ngrams = transform(
        starts, lambda start: array_join(F.slice("words", start, window), " ")
    )
    return (
        benchmark.select("item_id", words.alias("words"))
        .select("item_id", explode(ngrams).alias("ngram"))
        .filter("ngram != ''")
        .groupBy("ngram")
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _iter_shards(
    ngrams: DataFrame, shard_bytes: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield one or more n-gram shards, each sorted by `hash` and paired with a hash prefilter."""
    ngrams = materialise(ngrams)
    id_bytes = octet_length(col("item_ids").cast("string")) + 8 * size("item_ids")
    (total_bytes,) = ngrams.select(
        F.sum(octet_length("ngram") + id_bytes + _BYTES_PER_NGRAM)
    ).first()
    n_shards = (total_bytes or 0) // shard_bytes + 1
    for shard_idx in range(n_shards):
        shard = ngrams.filter(pmod(xxhash64("ngram"), n_shards) == shard_idx).toArrow()
        texts = shard["ngram"].combine_chunks()
        hashes = np.zeros(len(texts), np.int64)
        widths = np.zeros(len(texts), np.int32)
        for batch_slice in slice_by_size(texts):
            words = Words(texts[batch_slice], ALPHANUMERIC)
            hashes[batch_slice] = RollingHash(words.hashes()).of(
                words.first[:-1], words.first[1:]
            )
            widths[batch_slice] = words.counts
        hash_filter = np.zeros(max(8 << len(hashes).bit_length(), 2**18), bool)
        hash_filter[hashes & (len(hash_filter) - 1)] = True
        shard = shard.append_column("hash", [hashes]).append_column("width", [widths])
        yield shard.sort_by("hash").combine_chunks(), hash_filter


def _scan(
    ngrams: pa.Table,
    hash_filter: np.ndarray,
    texts: pa.Array,
    previous_spans: pa.ListArray,
    previous_ids: pa.ListArray,
) -> pa.StructArray:
    words = Words(texts, ALPHANUMERIC, lower=True)
    rolling_hash = RollingHash(words.hashes())
    is_hit = _words_in_spans_mask(words, previous_spans)
    item_ids = [set(ids) for ids in previous_ids.to_pylist()]
    for width in ngrams["width"].unique().to_pylist():
        text_idx, starts = words.windows(width)
        hashes = rolling_hash.of(starts, starts + width)
        candidates = np.flatnonzero(hash_filter[hashes & (len(hash_filter) - 1)])
        candidate_idx, ngram_idx = _find_matching_indices(
            hashes[candidates], ngrams["hash"].to_numpy()
        )
        hit_idx = candidates[candidate_idx]

        hit_text = words.strings((starts[hit_idx, None] + np.arange(width)).ravel())
        hit_text = pc.binary_join(
            to_list_array(hit_text, np.full(len(hit_idx), width)), " "
        )
        is_exact_match = pc.equal(hit_text, ngrams["ngram"].take(ngram_idx)).to_numpy(
            zero_copy_only=False
        )
        hit_idx = hit_idx[is_exact_match]
        ngram_idx = ngram_idx[is_exact_match]

        is_hit |= interval_mask(len(words), starts[hit_idx], starts[hit_idx] + width)
        hit_rows, hit_ngrams = np.divmod(
            np.unique(text_idx[hit_idx] * len(ngrams) + ngram_idx), len(ngrams)
        )
        for row, ids in zip(hit_rows, ngrams["item_ids"].take(hit_ngrams).to_pylist()):
            item_ids[row].update(ids)
    field_arrays = [
        words.counts,
        words.per_text(is_hit),
        words.spans(*words.runs(is_hit)),
        pa.array(map(sorted, item_ids), previous_ids.type),
    ]
    return pa.StructArray.from_arrays(field_arrays, _CONTAMINATION_FIELDS)


def _find_matching_indices(
    values: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs at which the two arrays have equal values."""
    match_starts = np.searchsorted(sorted_values, values)
    value_idx, offsets = enumerate_items(
        np.searchsorted(sorted_values, values, "right") - match_starts
    )
    return value_idx, match_starts[value_idx] + offsets


def _words_in_spans_mask(words: Words, spans: pa.ListArray) -> np.ndarray:
    """Return a boolean mask of the words that start inside one of their text's spans."""
    flat_spans = spans.flatten()
    if not len(flat_spans):
        return np.zeros(len(words), bool)
    text_offsets = np.repeat(
        words.code_points(words.text_offsets[:-1]), spans.value_lengths()
    )
    starts = words.code_points(words.starts)
    bounds = (
        np.searchsorted(starts, text_offsets + bound.to_numpy())
        for bound in flat_spans.flatten()
    )
    return interval_mask(len(words), *bounds)
