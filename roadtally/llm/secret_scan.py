"""Credential detection using regex patterns and randomness tests.

A token is classified as random if it passes the tests in `randomness` and is significantly more
uniform than an ordinary token. Significance thresholds are fitted on the whole corpus with the
Benjamini-Hochberg procedure, separately for each encoding and length band. A short run of letters
among millions of long words therefore needs far more evidence than a long base64 string.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, make_valid_utf8

from roadtally.llm.batches import (
    Columns,
    with_arrow_columns,
    map_arrow_batches,
    to_valid_utf8,
)
from roadtally.llm.randomness import ENCODINGS, run_randomness_tests
from roadtally.llm.words import Words, byte_set, replace_spans

# Maps (encoding, length band) to the minimum evidence in decibels, i.e. -10 * log10(p-value).
Thresholds = dict[tuple[int, int], int]


class _Rule(NamedTuple):
    """A regex rule. A match's last group must reach `min_length`; `hint` prefilters the texts."""

    kind: str
    pattern: str
    min_length: int
    hint: str


_KEY_NAMES = "password|passwd|secret|token|api_?key"
_ASSIGNMENT = rf"""({_KEY_NAMES})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_RULES = (
    _Rule("assign", f"(?ai){_ASSIGNMENT}", 12, f"(?i){_KEY_NAMES}"),
    _Rule("access", "(AKIA[A-Z0-9]+)", 18, "AKIA"),
    _Rule("hex", "([0-9a-f]{16,})", 16, "[0-9a-f]{16}"),
)
PATTERN_KINDS = tuple(rule.kind for rule in _RULES)
KINDS = (*PATTERN_KINDS, "random")

_SECRETS_SCHEMA = "secrets array<struct<kind: string, start: int, end: int>>"

_TOKEN_BYTES = byte_set(ENCODINGS[-1].alphabet.encode())
_PART_BYTES = byte_set((ascii_letters + digits).encode())

# Tokens below these limits are too short to test, and too easy to guess to be keys.
_MIN_SYMBOLS = 16
_MIN_BITS = 80

# Allowed false negative rate: the fraction of truly random tokens that the tests may reject.
_MISS_RATE = 0.001
_MAX_DECIBELS = 200


class _Candidates(NamedTuple):
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    encoding: np.ndarray
    band: np.ndarray
    decibels: np.ndarray


def fit_thresholds(
    documents: DataFrame, false_discovery_rate: float = 0.05
) -> Thresholds:
    """Fit evidence thresholds that control the false discovery rate over the whole corpus.

    Only a histogram is shuffled. Its size is bounded by the number of encodings, length bands and
    decibel values.
    """

    def score_tokens(texts: pa.Array) -> Columns:
        return _extract_candidates(texts)._asdict()

    tokens = map_arrow_batches(
        documents,
        score_tokens,
        "encoding int, band int, decibels int",
        to_valid_utf8("text"),
    )
    stratum = Window.partitionBy("encoding", "band")
    rank = F.sum("count").over(stratum.orderBy(desc("decibels")))
    thresholds = (
        tokens.groupBy("encoding", "band", "decibels")
        .count()
        .withColumn(
            "allowed", false_discovery_rate * rank / F.sum("count").over(stratum)
        )
        .filter("pow(10, -decibels / 10) <= allowed")
        .groupBy("encoding", "band")
        .agg(F.min("decibels"))
    )
    return {
        (encoding, band): decibels for encoding, band, decibels in thresholds.collect()
    }


def find_secrets(documents: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add `secrets`, an array of spans with a `kind` and `start` and `end` code point offsets.

    The kinds are an assignment to a password, secret, token or API key; a cloud access key id; 16
    or more lowercase hex digits; and a random token. Spans are sorted by start, then in `KINDS`
    order, and those of different kinds may overlap. All rows are returned and scanned
    independently. Null or empty text yields an empty array.
    """

    def scan_batch(texts: pa.Array) -> Columns:
        return {"secrets": _detect_secrets(texts, thresholds)}

    return with_arrow_columns(
        documents, scan_batch, _SECRETS_SCHEMA, to_valid_utf8("text")
    )


def redact_secrets(
    documents: DataFrame, thresholds: Thresholds, replacement: str = "[SECRET]"
) -> DataFrame:
    """Replace each span of `text` that `find_secrets` detects. Null text stays null."""

    def redact_batch(texts: pa.Array) -> Columns:
        spans = pa.array(_detect_secrets(texts.fill_null(""), thresholds))
        return {"text": replace_spans(texts, spans, replacement)}

    return with_arrow_columns(
        documents, redact_batch, "text string", make_valid_utf8("text")
    )


def _detect_secrets(texts: pa.Array, thresholds: Thresholds) -> list[list[dict]]:
    secrets = [[] for _ in range(len(texts))]
    for text_idx, start, kind_idx, end in sorted(
        [*_matches(texts), *_find_random_tokens(texts, thresholds)]
    ):
        secrets[text_idx].append({"kind": KINDS[kind_idx], "start": start, "end": end})
    return secrets


def _matches(texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
    for kind_idx, rule in enumerate(_RULES):
        for text_idx in np.flatnonzero(
            pc.match_substring_regex(texts, rule.hint)
        ).tolist():
            for match in re.finditer(rule.pattern, texts[text_idx].as_py()):
                if len(match[match.lastindex]) >= rule.min_length:
                    yield text_idx, match.start(), kind_idx, match.end()


def _find_random_tokens(
    texts: pa.Array, thresholds: Thresholds
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the candidates that meet their threshold, skipping any nested in another match."""
    candidates = np.column_stack(_extract_candidates(texts))
    significant = [
        (text_idx, start, -end)
        for text_idx, start, end, encoding, band, decibels in candidates.tolist()
        if decibels >= thresholds.get((encoding, band), _MAX_DECIBELS)
    ]
    last_end = 0, 0
    for text_idx, start, neg_end in sorted(significant):
        if (text_idx, start) >= last_end:
            last_end = text_idx, -neg_end
            yield text_idx, start, KINDS.index("random"), -neg_end


def _extract_candidates(texts: pa.Array) -> _Candidates:
    """Score long tokens and their long alphanumeric parts, such as keys in paths or after prefixes."""
    tokens = Words(texts, _TOKEN_BYTES)
    parts = Words(texts, _PART_BYTES)
    bounds = np.hstack([[words.starts, words.ends] for words in (tokens, parts)])
    starts, ends = np.unique(bounds[:, bounds[1] - bounds[0] >= _MIN_SYMBOLS], axis=1)
    results = run_randomness_tests(tokens.data, starts, ends)
    p_value = np.where(results.p_random() >= _MISS_RATE, results.p_ordinary, 1)
    decibels = -10 * np.log10(np.maximum(p_value, 10 ** (-_MAX_DECIBELS / 10)))
    band = 2 * np.log2(ends - starts)
    text_idx = np.searchsorted(tokens.text_offsets, starts, "right") - 1
    text_start, start, end = tokens.code_points(
        np.stack([tokens.text_offsets[text_idx], starts, ends])
    )
    columns = (
        text_idx,
        start - text_start,
        end - text_start,
        results.encoding,
        band,
        decibels,
    )
    return _Candidates(
        *(column[results.bits >= _MIN_BITS].astype(np.int32) for column in columns)
    )
