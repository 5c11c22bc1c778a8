"""Content-defined chunking that gives identical byte windows the same key at any offset.

Each window's *anchor* depends only on its content: it is the window's minimizer (the eight bytes
with the smallest hash), extended towards the middle of the window. Consecutive windows usually
share an anchor and are grouped into a *passage*. Duplicate windows always have identical anchors.
"""

from typing import NamedTuple

import numpy as np

from cashloom.llm.arrays import (
    HASH_MULTIPLIER_1,
    WORD_BYTES,
    sliding_uint64_view,
    hash_uint64,
)

WINDOWS_PER_BATCH = 1 << 15
POSITION_MASK = np.uint64(0xFFFFFF)


class Passages(NamedTuple):
    """Runs of ``counts`` consecutive windows starting at ``firsts``, with their anchor hashes."""

    firsts: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray

    def where(self, selector: np.ndarray) -> "Passages":
        """Select passages by boolean mask or index array."""
        return Passages(*(column[selector] for column in self))


def find_passages(data: np.ndarray, offsets: np.ndarray, length: int) -> Passages:
    """Return passages that cover every ``length``-byte window within a single text exactly once."""
    n_windows = len(data) - length + 1
    if n_windows <= 0:
        return Passages(
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
        )
    extension = (length - WORD_BYTES) // 2
    anchors = np.empty(n_windows, np.int32)
    for start in range(0, n_windows, WINDOWS_PER_BATCH):
        minimizers = _find_minimizer_positions(
            data[start : start + WINDOWS_PER_BATCH + length - 1], length
        )
        in_second_half = minimizers - np.arange(len(minimizers)) >= extension
        anchors[start : start + len(minimizers)] = (
            start + minimizers - extension * in_second_half
        )

    is_start = np.ones(n_windows, bool)
    is_start[1:] = anchors[1:] != anchors[:-1]
    is_start[offsets[offsets < n_windows]] = True
    starts = np.flatnonzero(is_start)
    text_ends = offsets[np.searchsorted(offsets, starts, "right")]
    counts = (
        np.minimum(np.append(starts[1:], n_windows), text_ends - length + 1) - starts
    )
    hashes = hash_windows(data, anchors[starts], WORD_BYTES + extension)
    return Passages(starts, counts, hashes).where(counts > 0)


def hash_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``length`` bytes (at least eight) at each of ``starts``."""
    words = sliding_uint64_view(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, WORD_BYTES):
        hashes = hash_uint64(hashes + words[starts + min(offset, length - WORD_BYTES)])
    return hashes


def _find_minimizer_positions(data: np.ndarray, length: int) -> np.ndarray:
    """Return the start offset of each window's eight-byte minimizer, leftmost on ties."""
    words = sliding_uint64_view(data)
    sort_keys = (words * HASH_MULTIPLIER_1) & ~POSITION_MASK | np.arange(
        len(words), dtype=np.uint64
    )
    span, target_span = 1, length - WORD_BYTES + 1
    while span < target_span:
        step = min(span, target_span - span)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        span += step
    return (sort_keys & POSITION_MASK).view(np.int64)
