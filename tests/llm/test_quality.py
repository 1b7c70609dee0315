"""Test quality metrics against a Python reference, and filtering on synthetic and labelled data."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from roadtally.llm.quality import (
    QualityRules,
    fit_profiles,
    jensen_shannon_distance,
    judge_quality,
    keep_good_documents,
)
from roadtally.llm.queries import document_quality
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    create_df,
    generate_text,
    spaced_words,
)


def create_docs_with_lang(spark, rows):
    return create_df(spark, rows, "doc_id long, text string, lang string")


def brute_force(text):
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated),
        failed,
        not failed,
    )


@pytest.fixture(scope="module")
def profiles(spark):
    """Fit English and German profiles, with low-quality duplicates dominating the German data."""
    texts = [
        (generate_text(n, 200, lang), lang) for n, lang in enumerate(["en", "de"] * 30)
    ]
    texts += [(text.replace(" ", "### "), lang) for text, lang in texts[:20]]
    texts += [(texts[1][0].replace(" ", " | "), "de")] * 100
    return fit_profiles(
        create_docs_with_lang(spark, [(n, *row) for n, row in enumerate(texts)])
    )


def test_counts_and_base_rules_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "é# ", "<c>\n", "\n", "A\r\n", " ", " \n", "12 "]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 150))))
        for n in range(100, 300)
    ]
    vocab = [f"w{n}" for n in range(50)]
    boundary_cases = [
        vocab,
        vocab[:49],
        vocab[:39] + vocab[:13],
        vocab[:38] + vocab[:13],
    ]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        *((300 + n, " ".join(words)) for n, words in enumerate(boundary_cases)),
    ]
    quality_df = judge_quality(
        create_docs_with_lang(spark, [(*row, None) for row in rows]), {}
    )
    expected = [(doc_id, *brute_force(text), None, None, None) for doc_id, text in rows]
    assert [row[7] for row in expected[-4:]] == [True, False, True, False]
    assert_same_rows(quality_df.drop("text", "lang"), expected)


def test_jensen_shannon_distance_matches_known_values():
    counts = np.array([[3, 3, 0], [0, 0, 5], [4, 0, 0]])
    expected = [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    assert jensen_shannon_distance(counts, np.array([0.5, 0.5, 0])) == pytest.approx(
        expected
    )


def test_profiles_learn_common_words_and_ignore_low_quality_text(profiles):
    assert {lang: profile.common_words[:2] for lang, profile in profiles.items()} == {
        "en": ["the", "of"],
        "de": ["der", "die"],
    }
    assert all(
        np.count_nonzero(profile.class_shares) == 5 for profile in profiles.values()
    )


def test_filter_keeps_only_prose_regardless_of_language_label(spark, profiles):
    text = generate_text(100, 400)
    # Low-quality cases: all caps, a navigation menu, a keyword list and a table of numbers.
    keywords = " ".join(word for word in text.split() if len(word) > 5)
    bad_texts = [
        text.upper(),
        text.replace(" ", " | "),
        keywords,
        " ".join(map(str, range(400))),
    ]
    good_docs = [
        (text, "en"),
        (generate_text(101, 55), "en"),
        (generate_text(102, 5_000, "de"), "en"),
    ]
    good_docs.append((f"{generate_text(103, 60)} 4111111111111111", "en"))
    rows = [
        (n, *row)
        for n, row in enumerate(
            good_docs + [(bad_text, "en") for bad_text in bad_texts]
        )
    ]
    assert_same_rows(
        keep_good_documents(create_docs_with_lang(spark, rows), profiles), rows[:4]
    )
    nearest = collect_by_id(
        judge_quality(create_docs_with_lang(spark, rows[:3]), profiles), "nearest_lang"
    )
    assert nearest == {0: "en", 1: "en", 2: "de"}


def test_profile_check_skips_short_texts_and_unknown_languages(spark, profiles):
    russian = " ".join(
        f"слово{'аб'[n % 2]}{chr(0x430 + n // 4)}{n % 4}" for n in range(100)
    )
    rows = [
        (1, "ALL CAPS!!!", "en"),
        (2, russian, "ru"),
        (3, russian, None),
        (4, russian, "en"),
    ]
    quality_df = judge_quality(
        create_docs_with_lang(spark, rows), profiles, QualityRules(min_words=1)
    )
    assert collect_by_id(quality_df, "kept") == {1: True, 2: True, 3: True, 4: False}


def test_quality_filter_agrees_with_unseen_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    quality_df = (
        document_quality(spark, sample_dir)
        .join(labels_df, "doc_id")
        .filter("NOT base_failed")
    )
    keep_rates = dict(
        quality_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.1
