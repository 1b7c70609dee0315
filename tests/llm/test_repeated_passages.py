"""Test passage deduplication against a brute-force index of all word n-grams."""

from __future__ import annotations

import random

import pytest

from roadtally.llm.postings import BUCKET_SETTING
from roadtally.llm.repeated_passages import remove_repeated_passages
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    documents,
    generate_text,
    spaced_words,
)
from tests.settings import session_settings


def brute_force(rows, window):
    def iter_windows(words):
        return enumerate(
            " ".join(words[i : i + window]) for i in range(len(words) - window + 1)
        )

    min_doc_ids = {}
    for doc_id, text in rows:
        for _, passage in iter_windows(
            spaced_words(text) if doc_id is not None else []
        ):
            min_doc_ids[passage] = min(doc_id, min_doc_ids.get(passage, doc_id))
    for doc_id, text in rows:
        words, removed_positions = spaced_words(text), set()
        for start, passage in iter_windows(words if doc_id is not None else []):
            if min_doc_ids[passage] < doc_id:
                removed_positions.update(range(start, start + window))
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), (
            None if text is None else remaining_words
        )


def assert_matches_brute_force(spark, rows, window):
    result = remove_repeated_passages(documents(spark, rows), window).collect()
    actual = [
        (doc_id, n_words, n_removed, None if text is None else spaced_words(text))
        for doc_id, text, n_words, n_removed, _ in result
    ]
    assert any(n_removed for _, _, n_removed, _ in actual)
    assert_same_rows(actual, brute_force(rows, window))


@pytest.mark.parametrize("bucket_bytes", ["8000000", "600"])
def test_removal_matches_brute_force_regardless_of_bucket_size(spark, bucket_bytes):
    rng = random.Random(2)
    word_lists = (
        rng.choices(["a", "A", "é", "b."], k=rng.randint(0, 40)) for _ in range(200)
    )
    rows = [
        (rng.randint(0, 400), rng.choice(" \n").join(words)) for words in word_lists
    ]
    with session_settings(spark, {BUCKET_SETTING: bucket_bytes}):
        assert_matches_brute_force(spark, rows, 6)


def test_edge_case_documents_match_brute_force(spark):
    assert_matches_brute_force(spark, [*EDGE_CASE_DOCUMENTS, (12, "again " * 60)], 50)


def test_windows_from_different_sources_merge_into_one_span(spark):
    rows = [(1, "a b c d"), (2, "c d e f"), (3, "é  a b c\nd e f  z a b")]
    result_df = remove_repeated_passages(documents(spark, rows), window=3)
    assert collect_by_id(result_df, "removed_spans") == {1: [], 2: [], 3: [(3, 14)]}
    assert collect_by_id(result_df, "text") == {
        1: "a b c d",
        2: "c d e f",
        3: "é    z a b",
    }


def test_keeps_first_occurrence_and_passages_shorter_than_window(spark):
    long_passage = generate_text(1, 50)
    short_passage = generate_text(2, 49)
    rows = [
        (n, f"start{n} {long_passage} middle{n} {short_passage} end{n}")
        for n in range(300, 0, -1)
    ]
    removed_counts = collect_by_id(
        remove_repeated_passages(documents(spark, rows)), "n_removed"
    )
    assert removed_counts == {n: 50 * (n > 1) for n in range(1, 301)}
