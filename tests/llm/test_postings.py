"""Tests for the batch and bucket sizes used to shuffle postings."""

from __future__ import annotations

import pyarrow as pa
import pytest

from roadtally.llm.postings import default_bucket_bytes, rebatch_by_size


@pytest.mark.parametrize("rows_per_batch", [1, 7, 5_000])
def test_rebatch_meets_target_size_regardless_of_input_batch_size(rows_per_batch):
    table = pa.table({"text": [f"{i:096}" for i in range(2_000)]})
    batches = list(rebatch_by_size(table.to_batches(rows_per_batch), 16_000))
    assert pa.Table.from_batches(batches).equals(table)
    assert all(14_000 <= batch.nbytes <= 16_500 for batch in batches[:-1])


def test_rebatch_preserves_oversized_rows_and_skips_empty_batches():
    table = pa.table({"text": ["", "x" * 1_000, "y"]})
    assert pa.Table.from_batches(rebatch_by_size(table.to_batches(), 100)).equals(table)
    assert list(rebatch_by_size([table.to_batches()[0][:0]], 100)) == []


def test_bucket_size_scales_with_sqrt_of_corpus_size_within_bounds():
    assert default_bucket_bytes(0) == default_bucket_bytes(10**10) == 2**23
    assert default_bucket_bytes(4 * 10**12) == pytest.approx(
        2 * default_bucket_bytes(10**12)
    )
    assert default_bucket_bytes(10**14) == 2**26
