"""Character, word, line and repetition counts for each text in a batch."""

from __future__ import annotations

import string
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from roadtally.llm.arrays import interval_mask, find_equal_runs
from roadtally.llm.words import WHITE_SPACE, RollingHash, Words, byte_set

# Character classes, defined by UTF-8 leading byte. Anything not listed is "other".
_FIRST_BYTES = {
    "lower case": string.ascii_lowercase.encode(),
    "upper case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "white space": WHITE_SPACE,
    "punctuation": b".,;:'\"()-",
    "exclamation": b"!?",
    "symbol": b"#*$%&|<>",
    "further alphabets": bytes(range(0xC3, 0xE2)),
    "ideographs": bytes(range(0xE3, 0xEE)),
}
CHARACTER_CLASSES = (*_FIRST_BYTES, "other")

_DIGITS = byte_set(_FIRST_BYTES["digit"])
_REPEAT_WINDOW = 3


def _classify_byte(byte: int) -> int:
    """Return a leading byte's class index, or `len(CHARACTER_CLASSES)` for a continuation byte."""
    if byte >> 6 == 0b10:
        return len(CHARACTER_CLASSES)
    return [*(byte in members for members in _FIRST_BYTES.values()), True].index(True)


_CLASS_TABLE = bytes(map(_classify_byte, range(256)))


class TextStatistics(NamedTuple):
    """Statistics with one value per text, or one row of character class counts in `classes`.

    Words are split on whitespace. `n_dup_lines` counts non-blank lines that duplicate an earlier
    line, and `n_repeat_words` counts words in trigrams that occur more than once in the text. In
    `classes` a run of digits counts once, so that one long number does not make a short text look
    like a table.
    """

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    classes: np.ndarray


def compute_text_statistics(texts: pa.Array) -> TextStatistics:
    """Compute statistics over the full length of each text."""
    words = Words(texts)
    byte_classes = np.frombuffer(words.data.translate(_CLASS_TABLE), np.uint8)
    class_counts = np.zeros((len(texts), len(CHARACTER_CLASSES)), np.int64)
    n_dup_lines = np.zeros(len(texts), np.int64)
    for i, (start, end) in enumerate(pairwise(words.text_offsets.tolist())):
        class_counts[i] = np.bincount(
            byte_classes[start:end], minlength=class_counts.shape[1] + 1
        )[:-1]
        lines = list(filter(bytes.strip, words.data[start:end].split(b"\n")))
        n_dup_lines[i] = len(lines) - len(set(lines))
    word_chars = (
        class_counts.sum(axis=1)
        - class_counts[:, CHARACTER_CLASSES.index("white space")]
    )
    n_symbols = class_counts[:, CHARACTER_CLASSES.index("symbol")]
    class_counts[:, CHARACTER_CLASSES.index("digit")] = Words(texts, _DIGITS).counts
    return TextStatistics(
        words.counts,
        word_chars,
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
        class_counts,
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    text_idx, starts = words.windows(_REPEAT_WINDOW)
    hashes = RollingHash(words.hashes()).of(starts, starts + _REPEAT_WINDOW) + text_idx
    order = np.argsort(hashes)
    _, counts = find_equal_runs(hashes[order])
    repeat_starts = starts[order[np.repeat(counts > 1, counts)]]
    return words.per_text(
        interval_mask(len(words), repeat_starts, repeat_starts + _REPEAT_WINDOW)
    )
