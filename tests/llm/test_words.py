"""Splitting and hashing words with arrays gives what plain string operations give."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from roadtally.llm.batches import slice_by_size
from roadtally.llm.words import RollingHash, Words, replace_spans
from tests.llm.corpus import spaced_words

TEXTS = st.lists(
    st.none() | st.text("aaab \n\x00é😀 ", max_size=60), min_size=1, max_size=6
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


def arrow(texts: list[str | None]) -> pa.Array:
    """The texts as a slice of a longer array, as tasks get them."""
    return pa.array(["before", *texts, "after"])[1:-1]


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_words_end_where_their_text_ends(texts):
    words = Words(arrow(texts))
    expected = [spaced_words(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.strings(np.arange(len(words))).to_pylist() == sum(expected, [])


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 3))
def test_windows_have_equal_hashes_just_if_they_have_equal_words(texts, width):
    words = Words(arrow(texts))
    _, starts = words.windows(width)
    hashes = RollingHash(words.hashes()).of(starts, starts + width).tolist()
    split = map(spaced_words, texts)
    windows = [
        tuple(own[i : i + width]) for own in split for i in range(len(own) - width + 1)
    ]
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.randoms())
def test_cutting_the_spans_of_marked_words_leaves_the_others(texts, chance):
    words = Words(arrow(texts))
    marked = np.array([chance.random() < 0.5 for _ in range(len(words))], bool)
    left = replace_spans(arrow(texts), words.spans(*words.runs(marked))).to_pylist()
    assert (
        sum(map(spaced_words, left), [])
        == words.strings(np.flatnonzero(~marked)).to_pylist()
    )
    assert [text is None for text in left] == [text is None for text in texts]


def test_every_byte_of_a_long_word_counts():
    variants = ["x" * place + "y" + "x" * (99 - place) for place in range(100)]
    assert len(set(Words(pa.array(variants)).hashes())) == 100


def test_slices_cover_every_text_once_and_stay_near_their_limit():
    texts = pa.array(["x" * 30, None, "x" * 500, "", *["x" * 30] * 20])
    parts = slice_by_size(texts, 100)
    assert sum((texts[part].to_pylist() for part in parts), []) == texts.to_pylist()
    assert max(len(texts[part]) for part in parts) <= 4
