"""Minimizer-based sampling of the suffixes to sort (Roberts et al., 2004).

A text window's anchor is the position of the short substring (seed) with the minimum hash. It depends only
on the window's bytes, so identical windows have their anchors at the same relative offset.
Adjacent windows usually share an anchor: with 50-byte windows, about one position in 14 is an anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

WINDOWS_PER_STEP = 1 << 15
_POSITION_MASK = np.uint64((1 << 17) - 1)
# An odd multiplier: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Anchors(NamedTuple):
    """Parallel arrays of anchor positions, min and max distances back to their window starts, and hashes."""

    position: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    hash: np.ndarray

    def take(self, selection: np.ndarray | slice) -> Anchors:
        return Anchors(*(values[selection] for values in self))


def batch_anchors(chunks: Iterable[Anchors], batch_size: int) -> Iterator[Anchors]:
    """Concatenate chunks into batches of at least `batch_size` anchors. The last may be smaller, but not empty."""
    batch, count = [], 0
    for chunk in chunks:
        batch.append(chunk)
        if (count := count + len(chunk.position)) >= batch_size:
            yield Anchors(*map(np.concatenate, zip(*batch)))
            batch, count = [], 0
    if count:
        yield Anchors(*map(np.concatenate, zip(*batch)))


def seed_bytes(window_size: int) -> int:
    """Return the seed length: long enough to be rare in prose, but leaving at least half the window as candidates."""
    return min(24, window_size // 2)


def window_distances(
    min_distances: np.ndarray, max_distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand anchors into windows, returning each window's anchor index and distance back from that anchor."""
    counts = max_distances.astype(np.int64) - min_distances + 1
    anchor_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        anchor_indices,
        np.arange(len(anchor_indices))
        - (np.cumsum(counts) - counts - min_distances)[anchor_indices],
    )


class TextBuffer:
    """Documents concatenated in `data` and delimited by `offsets`, with a window of padding at each end."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int):
        self.data = np.pad(data, (window, window + 8))
        self.offsets = offsets + window
        self.window = window
        self._words = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

    def _hash(self, starts: slice | np.ndarray, length: int) -> np.ndarray:
        hashes = np.uint64(0)
        for offset in range(0, length, 8):
            word = self._words[offset:][starts]
            if length - offset < 8:
                word = word << np.uint64(64 - 8 * (length - offset))
            hashes = (hashes ^ word) * _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        return hashes

    def document_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def anchors(self) -> Iterator[Anchors]:
        """Yield the anchors and seed hashes of all windows that do not cross a document boundary."""
        seed_length = seed_bytes(self.window)
        seeds_per_window = self.window - seed_length + 1
        end = self.offsets[-1] - self.window + 1
        for chunk_start in range(self.offsets[0], end, WINDOWS_PER_STEP):
            n_windows = min(WINDOWS_PER_STEP, end - chunk_start)
            hashes = self._hash(
                slice(chunk_start, chunk_start + n_windows + seeds_per_window - 1),
                seed_length,
            )
            minima = hashes * _HASH_MULTIPLIER & ~_POSITION_MASK | np.arange(
                len(hashes), dtype=np.uint64
            )
            span = 1
            while step := min(span, seeds_per_window - span):
                minima = np.minimum(minima[:-step], minima[step:])
                span = span + step
            run_bounds = np.flatnonzero(minima[1:] != minima[:-1]) + 1
            first = np.append(0, run_bounds)
            last = np.append(run_bounds, n_windows) - 1
            positions = (minima[first] & _POSITION_MASK).astype(np.int64)
            doc_indices = self.document_of(chunk_start + positions)
            first = np.maximum(first, self.offsets[doc_indices] - chunk_start)
            last = np.minimum(
                last, self.offsets[doc_indices + 1] - self.window - chunk_start
            )
            yield Anchors(
                chunk_start + positions,
                positions - last,
                positions - first,
                hashes[positions],
            ).take(first <= last)

    def window_by_window(self, anchors: Anchors) -> Iterator[Anchors]:
        """Expand `anchors` to one anchor per window, using the window's start position and full hash."""
        chunk_size = -(-WINDOWS_PER_STEP // self.window)
        for chunk_start in range(0, len(anchors.position), chunk_size):
            chunk = anchors.take(slice(chunk_start, chunk_start + chunk_size))
            anchor_indices, distances = window_distances(chunk.nearest, chunk.farthest)
            starts = chunk.position[anchor_indices] - distances
            yield Anchors(
                starts,
                np.zeros_like(starts),
                np.zeros_like(starts),
                self._hash(starts, self.window),
            )
