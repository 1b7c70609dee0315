"""Vectorised word splitting and sliding-window hashing for batches of texts."""

from __future__ import annotations

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadtally.llm.arrays import (
    to_list_array,
    enumerate_items,
    mix64,
    counts_to_offsets,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"

WHITE_SPACE = string.whitespace.encode()


def byte_set(members: Iterable[int]) -> bytes:
    """Build a `bytes.translate` table that maps `members` to 1 and all other bytes to 0."""
    members = set(members)
    return bytes(byte in members for byte in range(256))


NOT_WHITE_SPACE = byte_set(set(range(256)) - set(WHITE_SPACE))

# ASCII letters and digits, plus all non-ASCII characters.
ALPHANUMERIC = byte_set(
    [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def split_at_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words:
    """The words (maximal runs of `alphabet` bytes) in a batch of texts, indexed across the batch.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` has `counts[t]` words, starting at index
    `first[t]`. `lower` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, alphabet: bytes = NOT_WHITE_SPACE, lower: bool = False
    ):
        data, self.text_offsets = to_utf8_buffer(texts)
        self.data = data.lower() if lower else data
        in_word = np.frombuffer(data.translate(alphabet), bool)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def text_numbers(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.first, word_idx, "right") - 1

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(counts_to_offsets(values)[self.first])

    def strings(self, word_idx: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return split_at_offsets(self.data, offsets).take(2 * word_idx).cast(pa.string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed from all of its 8-byte chunks."""
        chunk_counts = (self.ends - self.starts + 7) // 8
        word_idx, chunk_idx = enumerate_items(chunk_counts)
        chunk_starts = self.starts[word_idx] + 8 * chunk_idx
        remaining = self.ends[word_idx] - chunk_starts
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        values = uint64_view[chunk_starts] & _LOW_BYTES[np.minimum(remaining, 8)]
        values += remaining.view(np.uint64) * _GOLDEN_RATIO
        return np.add.reduceat(mix64(values), counts_to_offsets(chunk_counts)[:-1])

    def windows(self, width: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each sliding window's text index and first word index. `width` may be per text."""
        text_idx, position = enumerate_items(np.maximum(self.counts - width + 1, 0))
        return text_idx, self.first[text_idx] + position

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end of each maximal run of flagged words within a text."""
        continues_run = np.zeros(len(self) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.first] = False
        return (
            np.flatnonzero(mask & ~continues_run[:-1]),
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Convert sorted word ranges to half-open code point spans (`SPANS_TYPE`) for each text."""
        text_idx = self.text_numbers(starts)
        text_starts = self.text_offsets[text_idx]
        positions = self.code_points(
            np.stack([text_starts, self.starts[starts], self.ends[ends - 1]])
        )
        bounds = list((positions[1:] - positions[0]).astype(np.int32))
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
        return to_list_array(spans, np.bincount(text_idx, minlength=len(self.counts)))

    def code_points(self, offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets."""
        continuations = np.flatnonzero(np.frombuffer(self.data, np.uint8) >> 6 == 0b10)
        return offsets - np.searchsorted(continuations, offsets)


class RollingHash:
    """Rabin-Karp hashes of any windows of a sequence, as polynomials in an odd base mod 2**64."""

    def __init__(self, items: np.ndarray, base: int = _GOLDEN_RATIO):
        powers = np.cumprod(np.full(len(items), base, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(items), pow(base, -1, 2**64), np.uint64)
        )
        self._prefixes = np.zeros(len(items) + 1, np.uint64)
        np.cumsum(items * powers, out=self._prefixes[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each half-open window, signed to match Spark's `long` type."""
        polynomials = (
            self._prefixes[ends] - self._prefixes[starts]
        ) * self._inverse_powers[starts]
        return mix64(polynomials).view(np.int64)


def replace_spans(
    texts: pa.Array, spans: pa.ListArray, replacement: str = ""
) -> pa.Array:
    """Replace each span with `replacement`, merging overlaps. Spans must be sorted by start."""
    has_spans = pc.greater(pc.list_value_length(spans), 0)
    updated_texts = []
    for text, text_spans in zip(
        texts.filter(has_spans).to_pylist(), spans.filter(has_spans).to_pylist()
    ):
        segments, last_end = [], 0
        for span in text_spans:
            if span["start"] >= last_end:
                segments.append(text[last_end : span["start"]])
            last_end = max(last_end, span["end"])
        updated_texts.append(replacement.join([*segments, text[last_end:]]))
    return pc.replace_with_mask(texts, has_spans, pa.array(updated_texts, texts.type))
