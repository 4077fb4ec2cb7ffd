"""Exact set membership using a Bloom filter cascade (Larisch et al., "CRLite", 2017).

Level 0 stores the member keys. Level 1 stores the non-members that pass level 0 (its false positives), level 2
stores the members that pass level 1, and so on until a level has no false positives. A key is a member if the
first level to reject it is odd-numbered. Results are exact only for keys in the universe used to build the cascade.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode_outer,
    expr,
    sha2,
    shiftright,
    substring,
    transform,
    unhex,
)

from wardline.llm.tasks import flatten_bytes, ship_library
from wardline.sources.workspace import materialize

MAX_CASCADE_BYTES = 64 << 20
# A low false positive rate at the first level means only about 0.1% of non-member keys are shuffled.
FIRST_LEVEL_NUM_HASHES = 10
LATER_LEVEL_NUM_HASHES = 5
MIN_LEVEL_WORDS = 4


class CascadeTooLarge(Exception):
    """Raised when the cascade would be too large to broadcast."""


def digest(key: Column) -> Column:
    """Return the first 128 bits of the key's SHA-256 hash."""
    return substring(unhex(sha2(key, 256)), 1, 16)


def _digests_to_uint64(digests: pa.Array) -> np.ndarray:
    return flatten_bytes(digests)[0].view(np.uint64).reshape(-1, 2)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _num_hashes(depth: int) -> int:
    return LATER_LEVEL_NUM_HASHES if depth else FIRST_LEVEL_NUM_HASHES


def _bit_positions(keys: np.ndarray, depth: int, n_words: int) -> np.ndarray:
    seeds = _splitmix64(
        np.arange(_num_hashes(depth), dtype=np.uint64)
        + np.uint64(depth * FIRST_LEVEL_NUM_HASHES + 1)
    )
    return (
        _splitmix64(_splitmix64(keys[:, :1] + seeds) ^ keys[:, 1:])
        % np.uint64(64 * n_words)
    ).astype(np.int64)


def _count_levels_passed(levels: Sequence[np.ndarray], keys: np.ndarray) -> np.ndarray:
    n_passed = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    for depth, level in enumerate(levels):
        bits = _bit_positions(keys[active_indices], depth, len(level))
        active_indices = active_indices[
            (level[bits >> 6] >> (bits & 63) & 1).all(axis=1)
        ]
        n_passed[active_indices] += 1
    return n_passed


@dataclass(frozen=True)
class BloomCascade:
    """A Bloom filter cascade, with each level's bit array stored as 64-bit words."""

    spark: SparkSession
    levels: tuple[np.ndarray, ...] = ()

    def passing(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose `digest` passes every level."""
        broadcast_levels = self.spark.sparkContext.broadcast(self.levels)

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(
                    _count_levels_passed(
                        broadcast_levels.value, _digests_to_uint64(batch["digest"])
                    )
                    == len(broadcast_levels.value)
                )

        return digests.mapInArrow(probe, digests.schema)

    def with_matches(self, df: DataFrame) -> DataFrame:
        """Replace the `keys` array with a `matches` array of its member keys. All keys must be in the universe.

        The probe is a separate plan node, so filters and joins on its output are not pushed below it.
        """
        broadcast_levels = self.spark.sparkContext.broadcast(self.levels)

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_member = (
                    _count_levels_passed(
                        broadcast_levels.value,
                        _digests_to_uint64(batch["digests"].flatten()),
                    )
                    % 2
                    == 1
                )
                offsets = batch["keys"].offsets.to_numpy()
                match_offsets = np.append(0, np.cumsum(is_member))[offsets - offsets[0]]
                matches = pa.ListArray.from_arrays(
                    match_offsets, batch["keys"].flatten().filter(is_member)
                )
                yield batch.drop_columns(["keys", "digests"]).append_column(
                    "matches", matches
                )

        schema = df.withColumn("matches", col("keys")).drop("keys").schema.toNullable()
        return df.withColumn("digests", transform("keys", digest)).mapInArrow(
            probe, schema
        )


def _build_level(digests_df: DataFrame, depth: int, n_words: int) -> np.ndarray:
    """Build one Bloom filter. Executors OR the bits of each word, so only the filter is collected to the driver."""

    def compute_bit_positions(digests: pa.Array) -> pa.Array:
        bits = _bit_positions(_digests_to_uint64(digests), depth, n_words)
        return pa.ListArray.from_arrays(
            np.arange(0, bits.size + 1, bits.shape[1], np.int32), bits.ravel()
        )

    bits = digests_df.select(
        explode_outer(arrow_udf(compute_bit_positions, "array<long>")("digest")).alias(
            "bit"
        )
    )
    words = (
        bits.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))"))
        .toArrow()
    )
    level = np.zeros(n_words, np.int64)
    level[words[0].to_numpy()] = words[1].to_numpy()
    return level


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Build a cascade that separates `members` from the rest of `universe`. Both need a string column `key`.

    The universe is scanned once, and only its false positives are shuffled. Duplicate keys are allowed and null keys
    are ignored. The cascade takes about two bytes per member; `CascadeTooLarge` is raised if it exceeds `max_bytes`.
    """
    ship_library(members.sparkSession)
    members, universe = (
        keys.select(digest(col("key")).alias("digest")).dropna()
        for keys in (members, universe)
    )
    cascade = BloomCascade(members.sparkSession)
    included = materialize(members.distinct())
    excluded = universe
    while n_keys := included.count():
        depth = len(cascade.levels)
        n_words = max(
            MIN_LEVEL_WORDS, math.ceil(n_keys * _num_hashes(depth) / math.log(2) / 64)
        )
        if 8 * (n_words + sum(map(len, cascade.levels))) > max_bytes:
            raise CascadeTooLarge(
                f"level {depth} has {n_keys} keys, which takes the cascade over {max_bytes} bytes"
            )
        cascade = BloomCascade(
            cascade.spark, (*cascade.levels, _build_level(included, depth, n_words))
        )
        accepted = cascade.passing(excluded)
        false_positives = (
            accepted
            if depth
            else accepted.distinct().join(included, "digest", "left_anti")
        )
        included, excluded = materialize(false_positives), included
    return cascade
