"""Test pattern matching against reference regexes, and random-token detection on injected keys.

All keys and passwords here are synthetic test data, not real credentials.
"""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from roadtally.llm.queries import document_secrets
from roadtally.llm.randomness import ENCODINGS, run_randomness_tests
from roadtally.llm.secret_scan import find_secrets, fit_thresholds, redact_secrets
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    documents,
    generate_text,
)

ALPHABETS = {encoding.name: encoding.alphabet for encoding in ENCODINGS}
PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}


def battery(*tokens):
    ends = np.cumsum([len(token) for token in tokens])
    return run_randomness_tests("".join(tokens).encode(), np.append(0, ends[:-1]), ends)


def brute_force(text):
    spans = sorted(
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    serialised = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        *(serialised.count(kind) for kind in PATTERNS),
        sha256(serialised.encode()).hexdigest(),
    )


def test_pattern_scan_matches_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token=",
        "API_KEY': '",
        "Passwd : ",
        "ſecret=",
        "toKen=",
        "AKIA",
        "ABCDEF0",
        "😀",
        " ",
    ]
    fragments += ["0123abcd", "0123abc", "x.y-"]
    rows = [
        (n, "".join(rng.choices(fragments, k=40))) for n in range(100, 400)
    ] + EDGE_CASE_DOCUMENTS
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = document_secrets(spark, str(tmp_path)).collect()
    expected = [(doc_id, *brute_force(text)) for doc_id, text in rows]
    assert all(any(row[col_index] for row in expected) for col_index in (1, 2, 3))
    assert_same_rows([row[:5] for row in actual], expected)
    for row in actual:
        base_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith("random")
        )
        assert sha256(base_spans.encode()).hexdigest() == row.base_sha256


def test_encoding_detection_picks_smallest_matching_alphabet():
    tokens = {
        "0123": "decimal",
        "01ab": "hex",
        "abxy": "lower-case letters",
        "XY27": "base32",
    }
    tokens |= {"aB3z": "base62", "aB+/": "base64", "aB_-": "base64url", "a/_b": "mixed"}
    assert [ENCODINGS[n].name for n in battery(*tokens).encoding] == list(
        tokens.values()
    )


@pytest.mark.parametrize("encoding", ["decimal", "hex", "base32", "base62"])
def test_random_token_rejection_rate_matches_significance_level(encoding):
    rng = random.Random(2)
    results = battery(
        *("".join(rng.choices(ALPHABETS[encoding], k=64)) for _ in range(4_000))
    )
    for p_values in (
        results.p_uniform,
        results.p_runs,
        results.p_serial,
        results.p_random(),
    ):
        assert 0.025 < (p_values < 0.05).mean() < 0.075


def test_each_randomness_test_detects_its_target_pattern():
    sequential = "0123456789abcdef" * 4
    alternating = "08192a3b4c5d6e7f" * 2
    results = battery("00ff0f0f000ff0fff00f0ff00f0f00ff", sequential, alternating)
    assert results.p_uniform[0] < 1e-9 and results.p_runs[0] > 0.1
    assert results.p_uniform[1] > 0.9 and results.p_serial[1] < 1e-6
    assert results.p_uniform[2] > 0.9 and results.p_runs[2] < 1e-6


def test_detects_injected_keys_with_few_false_positives(spark):
    rng = random.Random(3)
    vocab = "abstract request handler factory service manager context listener event stream".split()
    key_formats = [
        ("base62", 40),
        ("base64", 44),
        ("hex", 64),
        ("base32", 52),
        ("upper-case hex", 40),
    ]
    keys = ["".join(rng.choices(ALPHABETS[name], k=n)) for name, n in key_formats * 40]
    styles = ["".join, "_".join, "/".join, lambda words: "".join(map(str.title, words))]
    identifiers = [
        style(rng.sample(vocab, rng.randint(3, 6))) for style in styles * 500
    ]
    docs_df = documents(
        spark, [(n, f"Voilà {token}.") for n, token in enumerate(keys + identifiers)]
    )
    secrets = collect_by_id(find_secrets(docs_df, fit_thresholds(docs_df)), "secrets")
    flagged_ids = {
        n
        for n, spans in secrets.items()
        if any(span.kind == "random" for span in spans)
    }
    exact_matches = [
        ("random", 6, 6 + len(key)) in secrets[n] for n, key in enumerate(keys)
    ]
    assert sum(exact_matches) >= 0.95 * len(keys)
    assert len(flagged_ids - set(range(len(keys)))) <= 0.05 * len(flagged_ids)


def test_threshold_is_stricter_with_many_benign_tokens_of_same_length(spark):
    def is_detected(benign_token):
        docs_df = documents(
            spark, enumerate(["qzvkxmwjbdhgfycpkrwn", *[benign_token] * 1_000])
        )
        return bool(
            collect_by_id(find_secrets(docs_df, fit_thresholds(docs_df)), "secrets")[0]
        )

    assert not is_detected("internationalisation")
    assert is_detected("internationalisation" * 3)


def test_redaction_merges_overlapping_secrets(spark):
    key = "".join(random.Random(4).choices(ALPHABETS["base62"], k=48))
    texts = [
        "é token=0123456789abcdef01 end",
        f"see aaaa/aaaa/aaaa/aaaa/{key}",
        generate_text(1, 30),
        None,
    ]
    docs_df = documents(spark, enumerate(texts))
    expected = ["é [SECRET] end", "see aaaa/aaaa/aaaa/aaaa/[SECRET]", *texts[2:]]
    assert collect_by_id(
        redact_secrets(docs_df, fit_thresholds(docs_df)), "text"
    ) == dict(enumerate(expected))
