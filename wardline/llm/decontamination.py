"""Benchmark contamination detection using a set similarity join with prefix filtering.

Each benchmark item is split into sliding windows, each represented as a set of positional word shingles. Any
document span that meets the containment threshold must contain one of the window's rarest shingles (its
prefix), so only prefixes are joined to the corpus. Candidates are kept if the whole window fits within the
document, then verified against the actual words. Only built-in Spark functions are used.

The corpus is scanned twice, each time with a prefilter (see `sieve`). The first scan counts benchmark shingles and
shuffles only hashes. Windows with too few shingles in the corpus are pruned. The second scan finds the prefix shingles
of the remaining windows, all known to occur, and attaches the surrounding words only to those matches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    regexp_count,
    row_number,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from wardline.llm.corpus import (
    NORMALIZED_WORD_PATTERN,
    normalized_words,
    covered_length,
    wrap_with_row_key,
    row_key,
    min_count_for_fraction,
    text_or_empty,
    hash128,
    window_starts,
)
from wardline.llm.shuffles import BROADCAST_BYTES, Lookup
from wardline.llm.sieve import MAX_SIEVE_BYTES, sift
from wardline.sources.workspace import materialize


@dataclass(frozen=True)
class OverlapRule:
    """Settings for matching benchmark windows against documents.

    A window is `window_words` consecutive words of an item, or the whole item if shorter. It matches a document span
    of the same length that has at least a `containment` fraction of its shingles at the same offsets; 1 requires
    an exact match. Tables derived from the benchmark are broadcast up to `broadcast_bytes` and shuffled otherwise.
    The prefilter that keeps non-matching corpus rows out of those shuffles grows with the benchmark, up to `sieve_bytes`.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0
    broadcast_bytes: int = BROADCAST_BYTES
    sieve_bytes: int = MAX_SIEVE_BYTES

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "windows and shingles need a word at least, and containment must lie in (0, 1]"
            )


def _shingle_hash(start: Column, rule: OverlapRule) -> Column:
    """Hash `width` words from `start`. Avoids lambdas so the expression stays in the scan's whole-stage codegen."""
    offsets = range(rule.shingle_words)
    return xxhash64(
        *(
            when(col("width") > offset, get("words", start + offset))
            for offset in offsets
        )
    )


def _tokenize_benchmark(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Tokenize items into `words`, add the window `size` and shingle `width`, and drop items with no words."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"),
        normalized_words().alias("words"),
    )
    size = least(F.size("words"), lit(rule.window_words))
    return items.withColumns(
        {"size": size, "width": least(size, lit(rule.shingle_words))}
    ).filter("size > 0")


def _explode_windows(items: DataFrame) -> DataFrame:
    """Explode items to one row per window, with its `words` and their hash as the `window` ID."""
    starts = items.withColumn(
        "start", explode(window_starts(col("words"), col("size")))
    )
    windows = starts.withColumn(
        "words", F.slice("words", col("start") + 1, col("size"))
    )
    return windows.withColumn("window", hash128("words")).drop("start")


def _explode_shingles(passages: DataFrame, rule: OverlapRule) -> DataFrame:
    starts = passages.withColumn(
        "place", explode(window_starts(col("words"), col("width")))
    )
    return starts.withColumn("shingle", _shingle_hash(col("place"), rule)).drop(
        "item_id", "words"
    )


def find_candidate_positions(
    documents: DataFrame, target_shingles: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return document positions whose `shingle`, at each target `width`, passes a prefilter built from `target_shingles`."""
    n_targets, widths = target_shingles.select(count("*"), collect_set("width")).first()
    positions = documents.filter(lit(n_targets > 0)).select(
        row_key().alias("row_key"), normalized_words().alias("words")
    )
    positions = positions.select(
        "*", posexplode_outer("words").alias("position", "word")
    )
    positions = positions.withColumn(
        "width", explode(lit(widths or [rule.shingle_words]))
    )
    positions = positions.withColumn(
        "shingle", _shingle_hash(col("position"), rule)
    ).drop("word", "width")
    return sift(positions, target_shingles, "shingle", n_targets, rule.sieve_bytes)


def _with_context(positions: DataFrame, rule: OverlapRule) -> DataFrame:
    """Replace the document's `words` with a `context` of just the words a window around the position can cover."""
    context_start = greatest(col("position") - rule.window_words + 1, lit(0))
    context = concat_ws(
        " ", F.slice("words", context_start + 1, 2 * rule.window_words - 1)
    )
    return positions.withColumns(
        {"n_words": F.size("words"), "context_start": context_start, "context": context}
    ).drop("words")


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: Lookup, rule: OverlapRule
) -> DataFrame:
    """Select each window's rarest shingles (allowed mismatches + 1), omitting any that are absent from the corpus."""
    min_matches = greatest(
        min_count_for_fraction(col("size") - col("width") + 1, rule.containment), lit(1)
    )
    by_frequency_desc = Window.partitionBy("window").orderBy(
        desc("count"), "shingle", "place"
    )
    shingle_counts = frequencies.join(shingles, "shingle", col("window")).distinct()
    ranked = shingle_counts.withColumns(
        {"needed": min_matches, "rank": row_number().over(by_frequency_desc)}
    )
    return ranked.filter("rank >= needed").drop("count", "rank")


def _verify_candidates(candidates: DataFrame, window_lookup: Lookup) -> DataFrame:
    """Filter candidates by length and position, then verify them against the window's words."""
    start = col("position") - col("place")
    size = col("size")
    width = col("width")
    in_bounds = candidates.filter(
        (col("n_words") >= size) & start.between(0, col("n_words") - size)
    )
    candidate_words = F.slice(
        split("context", " "), greatest(start - col("context_start"), lit(0)) + 1, size
    )
    joined = window_lookup.join(
        in_bounds.withColumn("context", candidate_words), "window", col("row_key")
    )

    def shingle_matches_at(offset: Column) -> Column:
        return F.slice("context", offset + 1, width) == F.slice(
            "words", offset + 1, width
        )

    verified = joined.filter(
        F.size(F.filter(window_starts(col("words"), width), shingle_matches_at))
        >= col("needed")
    )
    span = struct(start.alias("start"), (start + size).alias("end"))
    return verified.select("row_key", "window", span.alias("span"))


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per contaminated document, with its `row_key`, matched word `spans` and benchmark `item_ids`.

    `benchmark` must have `item_id` and `text` columns. Matching is case-insensitive for A-Z, and ASCII punctuation
    separates words. Null and empty texts never match. An item with a null ID still contaminates documents
    but is omitted from `item_ids`. Duplicate items and documents count once.
    Texts are never truncated, extra columns are ignored, and an empty input produces no overlaps.
    """
    items = _tokenize_benchmark(benchmark, rule)
    broadcast_bytes = rule.broadcast_bytes
    frequencies = Lookup(
        find_candidate_positions(documents, _explode_shingles(items, rule), rule)
        .groupBy("shingle")
        .count(),
        broadcast_bytes,
    )
    prefixes = Lookup(
        _select_prefix_shingles(
            _explode_shingles(_explode_windows(items), rule), frequencies, rule
        ),
        broadcast_bytes,
    )
    candidate_windows = prefixes.join(
        _explode_windows(items), "window", col("item_id"), "left_semi"
    )
    candidate_windows = Lookup(
        candidate_windows.select("window", "words", "item_id").distinct(),
        broadcast_bytes,
    )
    window_lookup = Lookup(
        candidate_windows.rows.drop("item_id").distinct(), broadcast_bytes
    )
    positions = _with_context(
        find_candidate_positions(documents, prefixes.rows, rule), rule
    )
    matches = materialize(
        _verify_candidates(
            prefixes.join(positions, "shingle", col("row_key")), window_lookup
        )
    )

    spans = matches.groupBy("row_key").agg(
        sort_array(collect_set("span")).alias("spans")
    )
    matched_items = candidate_windows.join(
        matches.select("row_key", "window").distinct(), "window", col("row_key")
    )
    item_ids = matched_items.groupBy("row_key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return spans.join(item_ids, "row_key")


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `item_ids` and `spans` for every input row, including those with null IDs.

    `n_hit` is the number of words covered by any match from `find_overlaps`.
    """
    n_words = regexp_count(text_or_empty(), lit(NORMALIZED_WORD_PATTERN)).cast("long")
    word_counts = documents.select(row_key().alias("row_key"), n_words.alias("n_words"))
    spans = coalesce("spans", array())
    return word_counts.join(
        find_overlaps(documents, benchmark, rule), "row_key", "left"
    ).select(
        "row_key.doc_id",
        "n_words",
        covered_length(spans).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        spans.alias("spans"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents flagged by `find_overlaps` and return the remaining rows unchanged."""
    contaminated = Lookup(
        find_overlaps(documents, benchmark, rule).select("row_key"),
        rule.broadcast_bytes,
    )
    return (
        wrap_with_row_key(documents)
        .join(contaminated.side, "row_key", "left_anti")
        .select("document.*")
    )
