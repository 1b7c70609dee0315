"""Tests for benchmark decontamination, using a brute-force n-gram search as the reference."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from roadtally.llm import decontamination
from roadtally.llm.batches import arrow_schema
from roadtally.llm.decontamination import (
    cut_contamination,
    drop_contaminated,
    find_contamination,
)
from roadtally.llm.words import SPANS_TYPE, RollingHash
from tests.comparison import assert_same_rows, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    documents,
    create_df,
    lower_ascii,
    generate_text,
)

QUESTION = "Which of these twelve made-up words comes last in this small test item?"


def items(spark, rows):
    return create_df(spark, rows, "item_id long, text string")


def brute_force(text, benchmark, ngram_size):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in benchmark:
        item_words = tokenize(item_text)
        width = min(len(item_words), ngram_size)
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if width
        }
        for start in range(len(words) - width + 1):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return len(words), len(hit_positions), sorted(item_ids - {None})


@pytest.mark.parametrize("shard_bytes", [2**26, 1_500])
def test_hits_match_brute_force_regardless_of_shard_size(spark, shard_bytes):
    rng = random.Random(1)

    def random_text(max_words):
        words = rng.choices(
            ["a", "B", "b", "é", "É", "c1", "漢"], k=rng.randint(0, max_words)
        )
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    benchmark = [(item_id % 9, random_text(9)) for item_id in range(12)]
    benchmark += [(None, "c1 c1 c1"), (20, None), (21, "?!"), (22, "again again")]
    rows = [
        (doc_id, random_text(40)) for doc_id in range(100, 250)
    ] + EDGE_CASE_DOCUMENTS[:11]
    result_df = find_contamination(
        documents(spark, rows), items(spark, benchmark), 4, shard_bytes
    )
    expected = [(doc_id, *brute_force(text, benchmark, 4)) for doc_id, text in rows]
    assert 20 < sum(n_hit > 0 for _, _, n_hit, _ in expected) < len(rows)
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_finds_match_at_end_of_long_text_and_ignores_nine_word_overlap(spark):
    long_text = generate_text(1, 3_000) * 120
    texts = [
        f"{long_text} {QUESTION.upper()}",
        "Which of these twelve made-up words comes last?",
    ]
    result_df = find_contamination(
        documents(spark, enumerate(texts)), items(spark, [(7, QUESTION)])
    )
    start = len(long_text) + 1
    assert collect_by_id(result_df, "hit_spans") == {
        0: [(start, start + len(QUESTION) - 1)],
        1: [],
    }


def test_drop_removes_document_and_cut_removes_only_matched_span(spark):
    docs_df = documents(
        spark, [(1, f"Voilà: {QUESTION} Fin."), (2, "Clean text."), (3, None)]
    )
    benchmark_df = items(spark, [(7, QUESTION)])
    clean_texts = {2: "Clean text.", 3: None}
    assert (
        collect_by_id(drop_contaminated(docs_df, benchmark_df), "text") == clean_texts
    )
    assert (
        collect_by_id(cut_contamination(docs_df, benchmark_df), "text")
        == {1: "Voilà: ? Fin."} | clean_texts
    )


def test_empty_benchmark_produces_no_hits(spark):
    result_df = find_contamination(documents(spark, [(1, QUESTION)]), items(spark, []))
    assert result_df.drop("text").collect() == [(1, 14, 0, [], [])]


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    monkeypatch.setattr(
        RollingHash, "of", lambda _, starts, ends: np.zeros(len(starts), np.int64)
    )
    ngrams = decontamination._extract_ngrams(
        items(spark, [(1, "red fox"), (2, "old grey owl")]), 10
    )
    (shard,) = decontamination._iter_shards(ngrams, 2**20)
    empty_hits = (
        pa.array([[]], f.type)
        for f in arrow_schema(f"spans {SPANS_TYPE}, ids array<long>")
    )
    (result,) = decontamination._scan(
        *shard, pa.array(["a red owl, a red fox"]), *empty_hits
    ).tolist()
    assert (result["n_hit"], result["item_ids"]) == (2, [1])


def test_documents_are_scanned_once_and_never_shuffled(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = physical_plan(
        drop_contaminated(docs_df, items(spark, [(7, QUESTION)])), "simple"
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
