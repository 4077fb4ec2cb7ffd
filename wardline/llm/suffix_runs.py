"""Build sorted runs of anchored suffixes, front-code them for the shuffle, and merge them.

Each suffix is truncated to the bytes covered by its anchor's windows: the `head` starts at the anchor, and
`before` holds the preceding bytes in reverse. Both are zero-padded; window comparisons never reach the padding.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from wardline.llm.anchors import Anchors, TextBuffer, seed_bytes, window_distances
from wardline.llm.loser_tree import merge_runs

# `shared` is the longest common prefix (LCP) length between a head and the previous head in its run.
SUFFIX_DTYPE = np.dtype(
    [
        ("position", "<u4"),
        ("nearest", "<u2"),
        ("farthest", "<u2"),
        ("shared", "<u2"),
        ("rank", "<i8"),
    ]
)


class BackReferences(NamedTuple):
    """Ranges of `count` windows from `start` that skip the shuffle because they occur earlier in their block.

    Each window inherits the repeat flag of the window `shift` bytes earlier. A shift of 0 marks known repeats.
    """

    start: np.ndarray
    count: np.ndarray
    shift: np.ndarray


class SortedRuns(NamedTuple):
    """One sorted run per bucket, in three compressed parts. `tails` are the heads without their common prefixes."""

    bucket: list[int]
    suffixes: list[bytes]
    tails: list[bytes]
    before: list[bytes]


def _to_structured_array(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays(columns, dtype).view(dtype, np.ndarray)


def _argsort_rows(rows: np.ndarray) -> np.ndarray:
    return np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel())


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the length in bytes of each row's common prefix with the previous row."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=differs[1:, :-1])
    return differs.argmax(axis=1)


def _window_byte_masks(
    nearest: np.ndarray, farthest: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the head bytes and the preceding bytes that fall inside a window."""
    return (
        np.arange(window, 0, -1) > nearest[:, None],
        np.arange(window - seed_bytes(window)) < farthest[:, None],
    )


def _compress_runs(
    values: np.ndarray, sizes: np.ndarray, run_starts: np.ndarray
) -> list[bytes]:
    """Compress each run of `values`, given the entries per suffix (`sizes`) and each run's first suffix index."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return [
        compress(part.tobytes())
        for part in np.split(values, (np.cumsum(sizes) - sizes)[run_starts[1:]])
    ]


def _decompress_runs(parts: Iterable[bytes]) -> list[bytes]:
    return list(map(zstandard.ZstdDecompressor().decompress, parts))


def _sort_and_deduplicate(
    texts: TextBuffer, ranks: np.ndarray, anchors: Anchors, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, BackReferences]:
    """Return the sorted first occurrences (indices, heads, preceding bytes) and back-references for duplicates."""
    window = texts.window
    head_mask, before_mask = _window_byte_masks(
        anchors.nearest, anchors.farthest, window
    )
    context = sliding_window_view(texts.data, window + before_mask.shape[1])[
        anchors.position - before_mask.shape[1]
    ]
    heads = context[:, -window:] * head_mask
    before = context[:, -window - 1 :: -1] * before_mask

    # A single bytewise sort orders by bucket, then content, then position (and therefore document).
    key_fields = np.column_stack(
        [buckets, anchors.nearest, anchors.farthest, anchors.position]
    )
    key_fields = key_fields.astype(">u4").view(np.uint8)
    sort_keys = np.hstack([key_fields[:, :4], heads, before, key_fields[:, 4:]])
    order = _argsort_rows(sort_keys)
    is_first = _common_prefix_lengths(sort_keys[order]) < sort_keys.shape[1] - 4
    unique_indices = order[is_first]
    duplicates = anchors.take(order[~is_first])
    first_positions = anchors.position[
        unique_indices[np.cumsum(is_first)[~is_first] - 1]
    ]
    in_later_document = (
        ranks[texts.document_of(duplicates.position)]
        > ranks[texts.document_of(first_positions)]
    )
    shifts = np.where(in_later_document, 0, duplicates.position - first_positions)
    back_refs = BackReferences(
        duplicates.position - duplicates.farthest,
        duplicates.farthest - duplicates.nearest + 1,
        shifts,
    )
    return unique_indices, heads[unique_indices], before[unique_indices], back_refs


def deduplicate_suffixes(
    texts: TextBuffer, ranks: np.ndarray, anchors: Anchors
) -> tuple[Anchors, BackReferences]:
    """Return the first occurrence of each distinct suffix and back-references for the duplicates."""
    unique_indices, _, _, back_refs = _sort_and_deduplicate(
        texts, ranks, anchors, np.zeros_like(anchors.position)
    )
    return anchors.take(unique_indices), back_refs


def build_sorted_runs(
    texts: TextBuffer, ranks: np.ndarray, anchors: Anchors, buckets: np.ndarray
) -> tuple[SortedRuns, BackReferences]:
    """Sort suffixes into one run per bucket. First occurrences are kept and duplicates become back-references.

    `ranks` holds the document ids, which must be non-decreasing along `texts`.
    """
    unique_indices, heads, before, back_refs = _sort_and_deduplicate(
        texts, ranks, anchors, buckets
    )
    unique_anchors = anchors.take(unique_indices)
    lcp = _common_prefix_lengths(heads)
    run_buckets, run_starts = np.unique(buckets[unique_indices], return_index=True)
    lcp[run_starts] = 0
    head_mask, before_mask = _window_byte_masks(
        unique_anchors.nearest, unique_anchors.farthest, texts.window
    )
    tail_mask = head_mask & (np.arange(texts.window) >= lcp[:, None])
    suffixes = _to_structured_array(
        SUFFIX_DTYPE,
        *unique_anchors[:3],
        lcp,
        ranks[texts.document_of(unique_anchors.position)],
    )
    runs = SortedRuns(
        run_buckets.tolist(),
        _compress_runs(suffixes, np.ones_like(unique_indices), run_starts),
        _compress_runs(heads[tail_mask], tail_mask.sum(axis=1), run_starts),
        _compress_runs(before[before_mask], before_mask.sum(axis=1), run_starts),
    )
    return runs, back_refs


def pack_back_references(parts: Iterable[BackReferences]) -> bytes:
    """Delta-encode and compress back-references.

    Within a duplicated passage, ranges are adjacent and shifts change steadily, so the deltas compress well.
    """
    columns = np.hstack([np.stack(part) for part in parts])
    start, count, shift = columns[:, np.argsort(columns[0])]
    gaps = np.diff(start + count, prepend=0) - count
    return zstandard.compress(
        np.stack([gaps, count, np.diff(shift, prepend=0)]).astype("<i4").tobytes(), 1
    )


def resolve_back_references(packed: bytes, is_repeat: np.ndarray) -> None:
    """Update `is_repeat` in place from the back-references. Flags of shuffled windows must already be correct."""
    gaps, count, shift_deltas = np.frombuffer(
        zstandard.decompress(packed), "<i4"
    ).reshape(3, -1)
    ref_indices, distances = window_distances(np.ones_like(count), count)
    starts = np.cumsum(gaps + count)[ref_indices] - distances
    shifts = np.cumsum(shift_deltas)[ref_indices]
    is_repeat[starts] = shifts == 0
    # A referenced suffix may have been split into windows that are back-references themselves.
    # Their targets were shuffled, so two passes are enough.
    for _ in range(2):
        is_repeat[starts] = is_repeat[starts - shifts]


def _decode(
    runs: SortedRuns, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Decode all runs into suffix records, heads, preceding bytes and run boundaries."""
    parts = _decompress_runs(runs.suffixes)
    suffixes = np.frombuffer(b"".join(parts), SUFFIX_DTYPE)
    head_mask, before_mask = _window_byte_masks(
        suffixes["nearest"], suffixes["farthest"], window
    )
    unshared_mask = np.arange(window) >= suffixes["shared"][:, None]
    heads = np.zeros(head_mask.shape, np.uint8)
    before = np.zeros(before_mask.shape, np.uint8)
    heads[head_mask & unshared_mask] = np.frombuffer(
        b"".join(_decompress_runs(runs.tails)), np.uint8
    )
    before[before_mask] = np.frombuffer(
        b"".join(_decompress_runs(runs.before)), np.uint8
    )
    for column, is_unshared in zip(heads.T, unshared_mask.T):
        column[:] = column[is_unshared][np.cumsum(is_unshared) - 1]
    return (
        suffixes,
        heads,
        before,
        np.cumsum([0, *map(len, parts)]) // SUFFIX_DTYPE.itemsize,
    )


def find_repeats(
    runs: SortedRuns, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge runs and find the windows that also occur at a lower rank.

    For each suffix with repeated windows, returns its run index, its position and one repeat flag per distance
    before the anchor.
    """
    suffixes, heads, before, run_bounds = _decode(runs, window)
    merged = merge_runs(
        heads.view(f"V{window}").ravel().tolist(),
        suffixes["shared"].tolist(),
        run_bounds.tolist(),
    )
    head_order, head_lcp = map(np.array, merged)
    before_order = _argsort_rows(before)
    before_lcp = _common_prefix_lengths(before[before_order])
    head_sorted_pos = np.argsort(head_order)
    before_sorted_pos = np.argsort(before_order)
    nearest, farthest, ranks = (
        suffixes[name].copy() for name in ("nearest", "farthest", "rank")
    )

    is_repeat = np.zeros((len(suffixes), before.shape[1] + 1), bool)
    for distance in range(is_repeat.shape[1]):
        # Two windows are equal if they match on `distance` preceding bytes and `window - distance` head bytes.
        candidates = np.flatnonzero((nearest <= distance) & (distance <= farthest))
        head_group = np.cumsum(head_lcp < window - distance)[
            head_sorted_pos[candidates]
        ]
        before_group = np.cumsum(before_lcp < distance)[before_sorted_pos[candidates]]
        groups, group_ids = np.unique(
            head_group * (len(suffixes) + 1) + before_group, return_inverse=True
        )
        min_ranks = np.full(len(groups), np.iinfo(np.int64).max)
        np.minimum.at(min_ranks, group_ids, ranks[candidates])
        is_repeat[candidates, distance] = ranks[candidates] > min_ranks[group_ids]
    repeat_indices = np.flatnonzero(is_repeat.any(axis=1))
    return (
        np.searchsorted(run_bounds, repeat_indices, "right") - 1,
        suffixes["position"][repeat_indices],
        is_repeat[repeat_indices],
    )
