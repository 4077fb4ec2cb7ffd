"""A blocked Bloom filter (Putze et al., 2007) using built-in Spark functions, for prefiltering rows during a scan."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    collect_list,
    expr,
    sort_array,
    struct,
)

MAX_SIEVE_BYTES = 32 << 20
# Bits set per hash, all in one 64-bit word. The low hash bits select them (six per probe); the rest select the word.
NUM_PROBES = 6
WORDS_PER_PAGE = 1_024


def sift(
    df: DataFrame,
    hashes: DataFrame,
    key: str,
    n_hashes: int,
    max_bytes: int = MAX_SIEVE_BYTES,
) -> DataFrame:
    """Return the rows whose `key` (a 64-bit hash) is in `hashes`, plus a few false positives, without shuffling `df`.

    The filter allocates one word for each of the `n_hashes` hashes, for a false positive rate below 0.01%. Its size is
    capped at the larger of `max_bytes` and one page; at four hashes per word the rate is still below 1%.
    """
    n_words = WORDS_PER_PAGE * max(
        1, min(math.ceil(n_hashes / WORDS_PER_PAGE), max_bytes // (8 * WORDS_PER_PAGE))
    )
    slot = f"int(shiftrightunsigned({key}, {6 * NUM_PROBES})) % {n_words}"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key}, {6 * probe}) & 63))"
        for probe in range(NUM_PROBES)
    )
    zero_words = df.sparkSession.range(n_words).selectExpr("id AS slot", "0L AS bits")
    words = (
        zero_words.union(hashes.selectExpr(slot, mask))
        .groupBy("slot")
        .agg(bit_or("bits").alias("bits"))
    )
    pages = words.groupBy(expr(f"slot div {WORDS_PER_PAGE} AS sieve_page"))
    pages = pages.agg(
        sort_array(collect_list(struct("slot", "bits")))["bits"].alias("sieve_words")
    )
    page_matches = f"{slot} div {WORDS_PER_PAGE} = sieve_page"
    word = f"sieve_words[{slot} % {WORDS_PER_PAGE}]"
    return df.join(
        broadcast(pages),
        expr(f"{page_matches} AND ~{word} & ({mask}) = 0"),
        "left_semi",
    )
