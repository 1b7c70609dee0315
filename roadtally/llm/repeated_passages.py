"""Exact deduplication of passages across documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, flatten, make_valid_utf8

from roadtally.llm.arrays import to_list_array, interval_mask, find_equal_runs
from roadtally.llm.batches import Columns, with_arrow_columns
from roadtally.llm.postings import Postings, SharedPostings, find_shared_postings
from roadtally.llm.words import SPANS_TYPE, RollingHash, Words, replace_spans
from roadtally.session import materialise, unique_column_name

# A second, independent hash assigns windows to buckets, so a window can only collide with the few
# million in its own bucket or batch. That happens about once in 10**13 windows, at any corpus size.
_ROUTE_BASE = 0xD1342543DE82EF95

_RESULT_SCHEMA = (
    f"text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}"
)


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove from `text` every run of `window` words also found in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched
    against the original input, and adjacent or overlapping matches merge into one span. Whitespace
    around a span is preserved. Adds `n_words`, `n_removed` and `removed_spans` (code point offsets
    into the original text).

    All rows are returned. Null text stays null and has a word count of 0. Repeats within one text,
    or between rows with the same id, are not removed. Rows with a null id are excluded from
    matching.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")

    def build_postings(batch: pa.RecordBatch) -> tuple[Postings, Columns]:
        words = Words(batch["text"])
        text_idx, starts = words.windows(window)
        word_hashes = words.hashes()
        hashes = RollingHash(word_hashes).of(starts, starts + window)
        bucket_hashes = RollingHash(word_hashes, _ROUTE_BASE).of(
            starts, starts + window
        )
        return Postings(hashes, batch["doc_id"].to_numpy()[text_idx], bucket_hashes), {}

    def remove_duplicates(texts: pa.Array, duplicate_hashes: pa.ListArray) -> Columns:
        words = Words(texts)
        rolling_hash = RollingHash(words.hashes())
        matches = [np.empty(0, np.int64)]
        for text_idx in np.flatnonzero(duplicate_hashes.is_valid()):
            starts = np.arange(
                words.first[text_idx], words.first[text_idx + 1] - window + 1
            )
            hashes = rolling_hash.of(starts, starts + window)
            matches.append(
                starts[
                    _isin_sorted(hashes, duplicate_hashes[text_idx].values.to_numpy())
                ]
            )
        starts = np.concatenate(matches)
        is_removed = interval_mask(len(words), starts, starts + window)
        spans = words.spans(*words.runs(is_removed))
        return {
            "text": replace_spans(texts, spans),
            "n_words": words.counts,
            "n_removed": words.per_text(is_removed),
            "removed_spans": spans,
        }

    docs_with_id = documents.filter(col("doc_id").isNotNull())
    duplicates = find_shared_postings(
        docs_with_id,
        build_postings,
        _find_duplicate_windows,
        "doc_id long, hashes array<long>",
    )
    join_key = unique_column_name()
    hashes_col = unique_column_name()
    hashes_by_doc = duplicates.groupBy(col("doc_id").alias(join_key)).agg(
        flatten(collect_set("hashes")).alias(hashes_col)
    )
    joined = documents.join(
        materialise(hashes_by_doc), col("doc_id") == col(join_key), "left"
    )
    inputs = make_valid_utf8("text"), col(hashes_col)
    return with_arrow_columns(joined, remove_duplicates, _RESULT_SCHEMA, *inputs).drop(
        join_key, hashes_col
    )


def _find_duplicate_windows(shared: SharedPostings, _: pa.Table) -> Columns:
    """Return each document's window hashes that also occur in a document with a smaller id."""
    dup_idx = np.flatnonzero(shared.owners > shared.heads)
    dup_idx = dup_idx[np.lexsort([shared.hashes[dup_idx], shared.owners[dup_idx]])]
    doc_ids = shared.owners[dup_idx]
    hashes = shared.hashes[dup_idx]
    starts, counts = find_equal_runs(doc_ids)
    return {"doc_id": doc_ids[starts], "hashes": to_list_array(hashes, counts)}


def _isin_sorted(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    members = np.sort(members)
    return members.take(np.searchsorted(members, values), mode="clip") == values
