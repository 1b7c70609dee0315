"""Helpers for ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def enumerate_items(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given sequence lengths, return each item's sequence index and position in that sequence."""
    sequence_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        sequence_ids,
        np.arange(len(sequence_ids)) - counts_to_offsets(counts)[sequence_ids],
    )


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length `size` that is true inside any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists with the lengths in `counts`."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
