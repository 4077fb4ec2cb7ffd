"""Exact substring deduplication across documents, using a distributed merge sort of suffixes.

Documents are hash-partitioned into blocks of a few megabytes, and suffixes into the same number of buckets by
their leading bytes. Blocks and buckets exchange two rounds of messages:

1. Blocks send the seed hashes of their anchors, and buckets respond with those that occur more than once.
   A suffix whose seed is unique in the corpus cannot be part of a duplicate, so it is pruned before sorting.
2. Blocks sort the remaining suffixes and send them as front-coded runs. Buckets merge the runs with loser trees,
   find matching windows from the common prefixes, and respond with those that also occur in an earlier document.

Hashes are used only for partitioning and pruning; every duplicate is verified by comparing bytes. To avoid skew,
identical suffixes are sent once per sort, and the windows of a hot seed are partitioned by their full contents.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from wardline.llm.anchors import Anchors, TextBuffer, batch_anchors
from wardline.llm.corpus import text_or_empty
from wardline.llm.suffix_runs import (
    SortedRuns,
    deduplicate_suffixes,
    find_repeats,
    pack_back_references,
    resolve_back_references,
    build_sorted_runs,
)
from wardline.llm.tasks import pack_binary_array, flatten_bytes, ship_library

# Each sort batch holds one suffix per this many block bytes, which keeps memory proportional to block size.
BYTES_PER_SORTED_SUFFIX = 64
ROW_OVERHEAD_BYTES = 32
_MAX_COUNT = np.iinfo(np.uint16).max


def _message_schema(*payload_fields: str) -> pa.Schema:
    return pa.schema(
        {"block": pa.int64(), "bucket": pa.int64()}
        | dict.fromkeys(payload_fields, pa.binary())
    )


_SEED_COUNTS_SCHEMA = _message_schema("tags", "counts")
_SHARED_SEEDS_SCHEMA = _message_schema("shared", "hot")
_RUNS_SCHEMA = _message_schema("suffixes", "tails", "before", "followers")
_REPEATS_SCHEMA = _message_schema("positions", "flags", "followers")
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_bytes": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
        "kept": pa.binary(),
    }
)


def _pack_binary_column(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split `values` at the row indices in `starts` and pack each slice into one binary value."""
    return pack_binary_array(values, np.append(starts, len(values)))


def _unpack_binary_column(
    column: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat array of `dtype` values and the source row index of each value."""
    data, offsets = flatten_bytes(column)
    return data.view(dtype), np.repeat(
        np.arange(len(column)), np.diff(offsets) // np.dtype(dtype).itemsize
    )


def _build_message_table(schema: pa.Schema, n_rows: int, **columns) -> pa.Table:
    """Build a message table from `columns`. Integer scalars are repeated for every row; omitted columns are null."""
    columns = {
        name: np.full(n_rows, column) if isinstance(column, int) else column
        for name, column in columns.items()
    }
    return pa.table(
        [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
        schema=schema,
    )


def _isin_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    return (
        sorted_keys.take(np.searchsorted(sorted_keys, keys), mode="clip") == keys
        if len(sorted_keys)
        else keys < 0
    )


@dataclass(frozen=True)
class _DedupSteps:
    """The five deduplication steps, each applied to the rows of a single block or bucket."""

    window: int
    n_buckets: int
    hot_seed_count: int
    suffixes_per_sort: int

    def _open(self, documents: pa.Table) -> tuple[int, pa.ChunkedArray, TextBuffer]:
        documents = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return (
            documents["block"][0].as_py(),
            documents["doc_id"],
            TextBuffer(*flatten_bytes(documents["text"]), self.window),
        )

    def _keys(self, anchors: Anchors) -> np.ndarray:
        """Return a key per anchor: the bucket in the upper 32 bits and the seed's hash tag in the lower 32."""
        hashes = anchors.hash.view(np.int64)
        return (hashes >> 32) % self.n_buckets << 32 | hashes & 0xFFFFFFFF

    def count_seeds(self, documents: pa.Table) -> pa.Table:
        block, _, texts = self._open(documents)
        keys = np.concatenate(
            [np.empty(0, np.int64), *map(self._keys, texts.anchors())]
        )
        keys, counts = np.unique(keys, return_counts=True)
        buckets, starts = np.unique(keys >> 32, return_index=True)
        tags = _pack_binary_column(keys.astype(np.uint32), starts)
        counts = _pack_binary_column(
            counts.clip(max=_MAX_COUNT).astype(np.uint16), starts
        )
        return _build_message_table(
            _SEED_COUNTS_SCHEMA,
            len(buckets),
            block=block,
            bucket=buckets,
            tags=tags,
            counts=counts,
        )

    def find_shared_seeds(self, seed_counts: pa.Table) -> pa.Table:
        tags, source_rows = _unpack_binary_column(seed_counts["tags"], np.uint32)
        _, seed_indices = np.unique(tags, return_inverse=True)
        totals = np.bincount(
            seed_indices, _unpack_binary_column(seed_counts["counts"], np.uint16)[0]
        )[seed_indices]
        matched_rows = np.unique(source_rows[totals > 1])
        masks = {"shared": totals > 1, "hot": totals >= self.hot_seed_count}
        payloads = {
            name: _pack_binary_column(
                tags[mask], np.searchsorted(source_rows[mask], matched_rows)
            )
            for name, mask in masks.items()
        }
        blocks = seed_counts["block"].take(matched_rows)
        bucket = seed_counts["bucket"][0].as_py()
        return _build_message_table(
            _SHARED_SEEDS_SCHEMA,
            len(matched_rows),
            block=blocks,
            bucket=bucket,
            **payloads,
        )

    def _send(
        self,
        block: int,
        texts: TextBuffer,
        ranks: np.ndarray,
        anchors: Anchors,
        is_hot: np.ndarray,
    ) -> pa.Table:
        """Build sorted-run messages for a batch of anchors. Hot suffixes are deduplicated, then split into windows."""
        hot_anchors, back_refs = deduplicate_suffixes(
            texts, ranks, anchors.take(is_hot)
        )
        messages, all_back_refs = [], [back_refs]
        for batch in batch_anchors(
            chain([anchors.take(~is_hot)], texts.window_by_window(hot_anchors)),
            self.suffixes_per_sort,
        ):
            runs, back_refs = build_sorted_runs(
                texts, ranks, batch, self._keys(batch) >> 32
            )
            messages.append(
                _build_message_table(
                    _RUNS_SCHEMA, len(runs.bucket), block=block, **runs._asdict()
                )
            )
            all_back_refs.append(back_refs)
        # Only this block needs the back-references (`followers`); a bucket passes them back unchanged.
        back_ref_message = _build_message_table(
            _RUNS_SCHEMA,
            1,
            block=block,
            bucket=block,
            followers=[pack_back_references(all_back_refs)],
        )
        return pa.concat_tables([*messages, back_ref_message])

    def sort_suffixes(self, documents: pa.Table, shared_seeds: pa.Table) -> pa.Table:
        block, doc_ids, texts = self._open(documents)
        ranks = doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        messages = [_RUNS_SCHEMA.empty_table()]
        shared_keys, hot_keys = (
            np.sort(shared_seeds["bucket"].to_numpy()[source_rows] << 32 | tags)
            for tags, source_rows in (
                _unpack_binary_column(shared_seeds[name], np.uint32)
                for name in ("shared", "hot")
            )
        )
        candidates = (
            anchors.take(_isin_sorted(self._keys(anchors), shared_keys))
            for anchors in texts.anchors()
        )
        for anchors in batch_anchors(candidates, self.suffixes_per_sort):
            messages.append(
                self._send(
                    block,
                    texts,
                    ranks,
                    anchors,
                    _isin_sorted(self._keys(anchors), hot_keys),
                )
            )
        return pa.concat_tables(messages)

    def merge_suffixes(self, messages: pa.Table) -> pa.Table:
        back_ref_messages, run_messages = (
            messages.filter(messages[name].is_valid())
            for name in ("followers", "suffixes")
        )
        responses = [
            _build_message_table(
                _REPEATS_SCHEMA,
                len(back_ref_messages),
                block=back_ref_messages["block"],
                followers=back_ref_messages["followers"],
            )
        ]
        if len(run_messages):
            run_indices, positions, flags = find_repeats(
                SortedRuns(
                    *(run_messages[name].to_pylist() for name in SortedRuns._fields)
                ),
                self.window,
            )
            matched_runs, starts = np.unique(run_indices, return_index=True)
            payloads = {
                "positions": _pack_binary_column(positions, starts),
                "flags": _pack_binary_column(np.packbits(flags, axis=1), starts),
            }
            responses.append(
                _build_message_table(
                    _REPEATS_SCHEMA,
                    len(matched_runs),
                    block=run_messages["block"].take(matched_runs),
                    **payloads,
                )
            )
        return pa.concat_tables(responses)

    def _repeated_windows(self, texts: TextBuffer, repeats: pa.Table) -> np.ndarray:
        """Return a boolean mask marking the start of each window that also occurs in an earlier document."""
        is_repeat = np.zeros(len(texts.data), bool)
        positions, _ = _unpack_binary_column(
            repeats["positions"].drop_null(), np.uint32
        )
        if len(positions):
            flags = flatten_bytes(repeats["flags"].drop_null())[0].reshape(
                len(positions), -1
            )
            for distance, is_flagged in enumerate(
                np.unpackbits(flags, axis=1).view(bool).T
            ):
                is_repeat[positions[is_flagged] - distance] = True
        for back_refs in repeats["followers"].drop_null().to_pylist():
            resolve_back_references(back_refs, is_repeat)
        return is_repeat

    def remove_repeats(self, documents: pa.Table, repeats: pa.Table) -> pa.Table:
        _, doc_ids, texts = self._open(documents)
        removal_mask = self._repeated_windows(texts, repeats)
        covered_width = 1
        while step := min(covered_width, self.window - covered_width):
            removal_mask[step:] |= removal_mask[:-step].copy()
            covered_width += step
        continues_span = np.append(False, removal_mask[1:] & removal_mask[:-1])
        continues_span[texts.offsets] = False
        starts = np.flatnonzero(removal_mask & ~continues_span)
        ends = np.flatnonzero(removal_mask[:-1] & ~continues_span[1:]) + 1

        doc_starts = texts.offsets[texts.document_of(starts)]
        span_offsets = np.searchsorted(starts, texts.offsets)
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], fields=list(_SPAN_TYPE)
        )
        deduplicated_offsets = (
            texts.offsets - np.append(0, np.cumsum(ends - starts))[span_offsets]
        )
        deduplicated_texts = pack_binary_array(
            texts.data[~removal_mask], deduplicated_offsets
        )
        columns = [
            doc_ids,
            np.diff(texts.offsets),
            pa.ListArray.from_arrays(span_offsets, spans),
            deduplicated_texts,
        ]
        return pa.table(columns, schema=_RESULT_SCHEMA)


def _apply_per_bucket(
    messages_df: DataFrame, step: Callable, schema: pa.Schema
) -> DataFrame:
    return messages_df.groupBy("bucket").applyInArrow(
        lambda messages: step(messages), from_arrow_schema(schema)
    )


def _apply_per_block(
    blocks: GroupedData, responses_df: DataFrame, step: Callable, schema: pa.Schema
) -> DataFrame:
    cogrouped = blocks.cogroup(responses_df.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda documents, responses: step(documents, responses),
        from_arrow_schema(schema),
    )


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 4 << 20,
    hot_seed_count: int = 20_000,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed byte `spans` and the `kept` bytes for each input row.

    A UTF-8 byte is removed if it is part of a `min_bytes`-long substring that also occurs in the original text of a
    document with a smaller ID. A span may split a multibyte character, so `kept` is binary. Null texts are treated
    as empty, null IDs sort last, and rows with the same ID are not deduplicated against each other.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.

    `block_bytes` and `hot_seed_count` only affect performance. A task needs about 40 times `block_bytes` of memory,
    and larger blocks produce fewer, larger messages. A seed is hot if it occurs at least `hot_seed_count` times.
    """
    if not 2 <= min_bytes <= _MAX_COUNT or not 2 <= hot_seed_count <= _MAX_COUNT:
        raise ValueError(
            f"min_bytes and hot_seed_count must lie between 2 and {_MAX_COUNT}"
        )
    ship_library(documents.sparkSession)
    texts_df = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().cast("binary").alias("text"),
    )
    (total_bytes,) = texts_df.select(F.sum(length("text") + ROW_OVERHEAD_BYTES)).first()
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    steps = _DedupSteps(
        min_bytes,
        n_blocks,
        hot_seed_count,
        math.ceil(block_bytes / BYTES_PER_SORTED_SUFFIX),
    )

    def group_by_block() -> GroupedData:
        """Group the texts by block. Spark shuffles them once and reuses the exchange for all three per-block steps."""
        return texts_df.withColumn(
            "block", pmod(xxhash64("doc_id", "text"), lit(n_blocks))
        ).groupBy("block")

    seed_counts_df = group_by_block().applyInArrow(
        lambda table: steps.count_seeds(table), from_arrow_schema(_SEED_COUNTS_SCHEMA)
    )
    shared_seeds_df = _apply_per_bucket(
        seed_counts_df, steps.find_shared_seeds, _SHARED_SEEDS_SCHEMA
    )
    runs_df = _apply_per_block(
        group_by_block(), shared_seeds_df, steps.sort_suffixes, _RUNS_SCHEMA
    )
    repeats_df = _apply_per_bucket(runs_df, steps.merge_suffixes, _REPEATS_SCHEMA)
    return _apply_per_block(
        group_by_block(), repeats_df, steps.remove_repeats, _RESULT_SCHEMA
    )
