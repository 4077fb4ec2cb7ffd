"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance `r` share a variant within `ceil(r / 2)` bits of each. Every distinct
fingerprint is exploded into all such variants, rows are shuffled by variant, and the resulting candidate pairs
are verified. The number of fingerprints per variant is bounded by the size of the Hamming ball (65 for `r = 2`),
regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    first,
    min_by,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from wardline.llm.components import component_roots
from wardline.llm.corpus import (
    ascii_lower,
    bind_once,
    wrap_with_row_key,
    row_key,
    text_or_empty,
    window_starts,
    words,
)
from wardline.llm.shuffles import (
    Lookup,
    get_shuffle_partitions,
    salted_join,
    with_group_aggregate,
)
from wardline.llm.tasks import ship_library
from wardline.sources.workspace import materialize

BITS = 64
HASH_BATCH_SIZE = 1 << 15


def shingle_hashes(text: Column, shingle_words: int) -> Column:
    """Return the XXH64 hash of each word shingle, including duplicates. A text with fewer words forms one shingle."""

    def hash_shingles(tokens: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return xxhash64(
                concat_ws(
                    " ", *(tokens[start + offset] for offset in range(shingle_words))
                )
            )

        is_short = size(tokens).between(1, shingle_words - 1)
        full_text_hash = array(xxhash64(concat_ws(" ", tokens)))
        return when(is_short, full_text_hash).otherwise(
            transform(window_starts(tokens, shingle_words), hash_shingle_at)
        )

    return bind_once(words(ascii_lower(text)), hash_shingles)


def _simhash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = batch["hashes"].values.to_numpy()
        offsets = batch["hashes"].offsets.to_numpy()
        bit_counts = np.zeros((len(batch), BITS), np.int64)
        for row_index, (row_start, row_end) in enumerate(
            zip(offsets.tolist(), offsets[1:].tolist())
        ):
            for start in range(row_start, row_end, HASH_BATCH_SIZE):
                bits = np.unpackbits(
                    hashes[start : min(start + HASH_BATCH_SIZE, row_end)].view(np.uint8)
                )
                bit_counts[row_index] += bits.reshape(-1, BITS).sum(
                    axis=0, dtype=np.uint16
                )
        fingerprints = np.packbits(2 * bit_counts > np.diff(offsets)[:, None]).view(
            np.int64
        )
        yield pa.record_batch(
            {"row_key": batch["row_key"], "fingerprint": fingerprints}
        )


def compute_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `row_key` and a 64-bit SimHash `fingerprint`. A bit is set if over half of the shingle hashes set it."""
    ship_library(documents.sparkSession)
    hashes = shingle_hashes(text_or_empty(), shingle_words)
    hashed_df = documents.select(row_key().alias("row_key"), hashes.alias("hashes"))
    return hashed_df.mapInArrow(
        _simhash_batches,
        StructType([hashed_df.schema["row_key"]]).add("fingerprint", LongType()),
    )


def _hamming_ball_masks(radius: int) -> Column:
    """Return an array of all bitmasks with at most `radius` bits set."""
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(BITS), count)
    ]
    return expr(
        f"array({', '.join(f'{mask}L' for mask in np.array(masks, np.uint64).view(np.int64))})"
    )


def _hamming_distance(left: str, right: str) -> Column:
    return bit_count(col(left).bitwiseXOR(col(right)))


def find_similar_fingerprints(
    fingerprints_df: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return verified `(fingerprint, partner)` edges that connect all fingerprints within `max_distance` bits.

    Fingerprints that share a variant are paired with the one nearest to it. That one is within `max_distance` of
    both ends of any edge through the variant, so connected components are preserved without generating all pairs.
    """
    # Repartition explicitly: Spark would size these tasks by their input, which is far smaller than the exploded output.
    distinct_df = (
        fingerprints_df.select("fingerprint")
        .distinct()
        .repartition(get_shuffle_partitions(fingerprints_df))
    )
    exploded_df = distinct_df.withColumn(
        "mask", explode(_hamming_ball_masks((max_distance + 1) // 2))
    )
    variants_df = exploded_df.select(
        "fingerprint", col("fingerprint").bitwiseXOR(col("mask")).alias("variant")
    )
    variant_window = Window.partitionBy("variant").orderBy(
        _hamming_distance("fingerprint", "variant"), "fingerprint"
    )
    candidates_df = variants_df.select(
        "fingerprint", first("fingerprint").over(variant_window).alias("partner")
    )
    return candidates_df.filter(
        _hamming_distance("fingerprint", "partner").between(1, max_distance)
    ).distinct()


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id`, `is_first` and `row_key` for each input row.

    `component_id` is the smallest ID in the connected component, and `is_first` marks the document with that ID.
    Null, empty and blank texts have fingerprint zero and are matched like any other. Null IDs sort last, so
    `component_id` is null only if every ID in the component is null. Duplicate rows get identical results.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "a shingle needs a word at least, and the distance cannot be negative"
        )
    fingerprints_df = materialize(compute_fingerprints(documents, shingle_words))
    roots_df = component_roots(
        find_similar_fingerprints(fingerprints_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    key = col("row_key")
    doc_id = col("row_key.doc_id")
    members_df = salted_join(fingerprints_df, roots_df, "fingerprint", key, "left")
    members_df = materialize(
        members_df.withColumn("root", coalesce("root", "fingerprint"))
    )
    members_df = with_group_aggregate(
        members_df, "root", "first", F.min, struct(doc_id.isNull(), key), spread=key
    )
    return members_df.select(
        doc_id,
        "fingerprint",
        col("first.row_key.doc_id").alias("component_id"),
        (key == col("first.row_key")).alias("is_first"),
        key,
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unchanged copy of the first document in each group from `near_duplicate_groups`.

    Only rows with a duplicate row key are grouped, and they are partially aggregated before the shuffle.
    """
    keyed_df = wrap_with_row_key(documents)
    counts_df = (
        near_duplicate_groups(documents, shingle_words, max_distance)
        .groupBy("row_key", "is_first")
        .count()
    )
    duplicate_lookup = Lookup(
        counts_df.filter("NOT is_first OR count > 1").drop("count")
    )
    duplicated_first_df = keyed_df.join(
        Lookup(duplicate_lookup.rows.filter("is_first")).side, "row_key", "left_semi"
    )
    canonical_document = min_by(
        "document", col("document").dropFields("text").cast("string")
    )
    unique_first_df = keyed_df.join(duplicate_lookup.side, "row_key", "left_anti")
    return unique_first_df.union(
        duplicated_first_df.groupBy("row_key").agg(canonical_document)
    ).select("document.*")
