"""Quality filtering: per-text metrics and removal of boilerplate lines repeated across a host's documents.

Menus, footers and notices recur in many documents of one host, while real content does not. Lines are
therefore normalised, hashed and counted per host. Content does recur in near-duplicates, though, so these are
detected with a MinHash sketch, and the first of them keeps the lines that only they repeat.

Only built-in Spark functions are used. One pass reduces each text to its metrics and hashes, and all later steps
work on those, so counting shuffles no text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from wardline.llm.corpus import (
    WORD_PATTERN,
    bind_once,
    covered_length,
    text_or_empty,
    hash128,
    window_starts,
    with_text,
    words,
)
from wardline.llm.shuffles import BROADCAST_BYTES, Lookup, store

SYMBOL_PATTERN = r"[#*$%&|<>]"
# Matches whitespace within a line, unless it is already a single space.
WHITESPACE_PATTERN = r"[ \t\x0B\f\r](?:[ \t\x0B\f\r]+|(?<! ))"
REPEAT_WINDOW = 3
MAX_DUPLICATES_FOR_LOOKUP = 24
SHINGLE_WORDS = 5
# Bottom-k MinHash: the number of smallest shingle hashes kept in a text's sketch.
SKETCH_SIZE = 32
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_MAX_ID = 2**63 - 1


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A text is a near-duplicate if more than `near_copy_share` of its sketch appears in the sketches of same-host texts
    with smaller ids; otherwise it is an original. A line is boilerplate on a host if it appears in more than
    `max_line_documents` of the host's texts, and also in more than `max_line_share` of them or in more than
    `line_ceiling` originals.

    A line's frequency is attributed to near-duplicates if the originals containing it number at most
    `max_line_documents`, or at most `missed_copy_share` of the texts containing it, which allows for sketch false
    negatives. Such a line is kept in the text with the smallest id.

    A document is `depleted` if less than `min_left_share` of its words remain after boilerplate removal. It fails the
    base rules if it has fewer than `min_words` words, or more than `max_repeat_percent` of them in repeated word
    trigrams. Lookup tables of lines and texts are broadcast up to `broadcast_bytes` and shuffled above that.
    """

    max_line_documents: int = 5
    max_line_share: float = 0.05
    min_left_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50
    line_ceiling: int = 10
    near_copy_share: float = 0.67
    missed_copy_share: float = 0.02
    broadcast_bytes: int = BROADCAST_BYTES


def _text_id(host_col: str) -> Column:
    """Return an id shared by identical texts on the same host."""
    return hash128(xxhash64(host_col), text_or_empty()).alias("text_id")


def _count_repeated_words(ngram_hashes: Column, sorted_hashes: Column) -> Column:
    """Count the words covered by repeated n-grams, whose hashes are adjacent in `sorted_hashes`.

    With few duplicate hashes, look them up at every position. With many, sort the positions too, in O(n log n).
    """

    def find_by_sorting(indexed_hashes: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return item["hash"].isin(
                get(sorted_hashes, index - 1), get(sorted_hashes, index + 1)
            )

        return F.filter(sort_array(indexed_hashes), is_duplicate)["start"]

    def find_repeated_starts(duplicates: Column) -> Column:
        starts = window_starts(ngram_hashes, 1)
        matches = F.filter(
            starts, lambda start: array_contains(duplicates, ngram_hashes[start])
        )
        fast_path = when(size(duplicates) == 0, array()).when(
            size(duplicates) <= MAX_DUPLICATES_FOR_LOOKUP, matches
        )
        return fast_path.otherwise(
            find_by_sorting(
                arrays_zip(ngram_hashes.alias("hash"), starts.alias("start"))
            )
        )

    def to_span(start: Column) -> Column:
        return struct(start.alias("start"), (start + REPEAT_WINDOW).alias("end"))

    duplicates = array_distinct(
        F.filter(sorted_hashes, lambda x, index: x == get(sorted_hashes, index + 1))
    )
    return covered_length(
        transform(bind_once(duplicates, find_repeated_starts), to_span)
    )


def _sketch(ngram_hashes: Column) -> Column:
    """Build the MinHash sketch. Each shingle is hashed from its host and the two overlapping n-grams that cover it."""
    trailing_hashes = F.slice(
        ngram_hashes, SHINGLE_WORDS - REPEAT_WINDOW + 1, size(ngram_hashes)
    )
    shingles = transform(
        trailing_hashes,
        lambda trailing, start: xxhash64("host", ngram_hashes[start], trailing),
    )
    return array_distinct(F.slice(sort_array(shingles), 1, SKETCH_SIZE))


def _hash_lines(text: Column) -> Column:
    """Return the hash and word count of each line, after normalising case, whitespace and numbers."""

    def hash_line(line: Column) -> Column:
        n_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
        return when(
            line != "",
            struct(
                xxhash64("host", line).alias("hash"), (n_spaces + 1).alias("n_words")
            ),
        )

    normalised = regexp_replace(
        regexp_replace(lower(text), "[0-9]+", "0"), WHITESPACE_PATTERN, " "
    )
    return transform(split(normalised, "\n"), lambda line: hash_line(trim(line)))


def profile_texts(documents: DataFrame, host_col: str = "source") -> DataFrame:
    """Return each row's `doc_id`, `host` and `text_id` hashes, `METRIC_COLUMNS`, hashed `lines` and `sketch`.

    `n_dup_lines` counts lines that contain a word and duplicate an earlier line. `n_repeat_words` counts the words
    in any word trigram that occurs more than once, including its first occurrence.
    """
    text = col("text")
    text_words = col("words")
    ngram_hashes = col("windows")

    def hash_ngram(start: Column) -> Column:
        return xxhash64(
            *(text_words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    rows = documents.select(
        "doc_id",
        xxhash64(host_col).alias("host"),
        _text_id(host_col),
        text_or_empty().alias("text"),
    )
    rows = rows.withColumn("words", words(text))
    rows = rows.withColumn(
        "windows", transform(window_starts(text_words, REPEAT_WINDOW), hash_ngram)
    )
    rows = rows.withColumn("ordered", sort_array(ngram_hashes))
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics = (
        size(text_words),
        length(concat_ws("", text_words)),
        regexp_count(text, lit(SYMBOL_PATTERN)),
        bind_once(
            lines_with_words, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        _count_repeated_words(ngram_hashes, col("ordered")),
    )
    with_metrics = rows.withColumns(
        {name: metric.cast("long") for name, metric in zip(METRIC_COLUMNS, metrics)}
    )
    profile_columns = {
        "lines": _hash_lines(text),
        "sketch": _sketch(ngram_hashes),
        "row_no": monotonically_increasing_id(),
    }
    return store(
        with_metrics.withColumns(profile_columns).drop(
            "text", "words", "windows", "ordered"
        )
    )


def deduplicate_profiles(
    profiles: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return one profile per `text_id`, with its smallest document id as `first_id` and an `is_near_copy` flag.

    Texts are never compared pairwise, so a large near-duplicate cluster costs no more than as many unrelated texts.
    """
    row_no = col("row_no")
    doc_id = coalesce("doc_id", lit(_MAX_ID))
    min_aggs = F.min(row_no).alias("first_row"), F.min(doc_id).alias("id")
    duplicates = profiles.groupBy("text_id").agg(*min_aggs, count("*").alias("copies"))
    duplicates = Lookup(
        duplicates.filter("copies > 1").drop("copies"), limits.broadcast_bytes
    )
    texts = duplicates.join(profiles, "text_id", row_no, "left").filter(
        coalesce("first_row", row_no) == row_no
    )
    texts = texts.select(
        "text_id",
        "host",
        "lines",
        "sketch",
        row_no,
        coalesce("id", doc_id).alias("first_id"),
    )

    shingles = texts.select(
        row_no,
        "first_id",
        size("sketch").alias("size"),
        explode("sketch").alias("shingle"),
    )
    shared = shingles.groupBy("shingle").agg(
        F.min("first_id").alias("earliest"), F.max("first_id").alias("latest")
    )
    shared = Lookup(
        shared.filter("earliest < latest").drop("latest"), limits.broadcast_bytes
    )
    overlaps = (
        shared.join(shingles, "shingle", row_no)
        .filter("earliest < first_id")
        .groupBy(row_no, "size")
        .count()
    )
    near_duplicates = Lookup(
        overlaps.filter(col("count") > limits.near_copy_share * col("size")),
        limits.broadcast_bytes,
    )
    is_near_duplicate = col("count").isNotNull().alias("is_near_copy")
    return texts.join(near_duplicates.side, "row_no", "left").select(
        "text_id", "host", "lines", "first_id", is_near_duplicate
    )


def _find_boilerplate(texts: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return each `line` above the thresholds and, as `keeper`, the id of the text that retains it, if any.

    Counts are partially aggregated before the shuffle.
    """
    lines = texts.withColumn("line", explode(array_distinct("lines.hash"))).dropna(
        subset="line"
    )
    count_aggs = count("*").alias("texts"), count_if(~col("is_near_copy")).alias(
        "originals"
    )
    line_counts = lines.groupBy("host", "line").agg(
        *count_aggs, F.min("first_id").alias("id")
    )
    n_texts = col("texts")
    n_originals = col("originals")
    hosts = Lookup(
        texts.groupBy("host").count().filter(f"count > {limits.max_line_documents}"),
        limits.broadcast_bytes,
    )
    frequent = hosts.join(
        line_counts.filter(n_texts > limits.max_line_documents), "host", col("line")
    )
    boilerplate = frequent.filter(
        (n_texts > limits.max_line_share * col("count"))
        | (n_originals > limits.line_ceiling)
    )
    from_near_duplicates = n_originals <= greatest(
        lit(limits.max_line_documents), limits.missed_copy_share * n_texts
    )
    return boilerplate.select(
        "line", when(from_near_duplicates, col("id")).alias("keeper")
    )


def _find_lines_to_remove(texts: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the line numbers (`removed_lines`) and `n_removed_words` for each text with lines to remove."""
    lines = texts.select(
        "text_id", "first_id", posexplode("lines").alias("line_no", "hashed")
    )
    lines = lines.selectExpr(
        "text_id", "first_id", "line_no", "hashed.hash AS line", "hashed.n_words"
    ).dropna()
    boilerplate = Lookup(_find_boilerplate(texts, limits), limits.broadcast_bytes).join(
        lines, "line", col("text_id")
    )
    removed = boilerplate.filter("NOT keeper <=> first_id").groupBy("text_id")
    line_numbers = sort_array(collect_list("line_no"))
    return removed.agg(
        line_numbers.alias("removed_lines"), F.sum("n_words").alias("n_removed_words")
    )


def assess_quality(
    documents: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the quality metrics, boilerplate lines and filter decision for each input row.

    The columns are `doc_id`, the `METRIC_COLUMNS`, `base_failed`, `kept`, `depleted`, `n_removed_lines`,
    `n_removed_words`, `removed_lines` (0-based line numbers), and `text_id`.

    Identical texts on a host count once, under their smallest id, so duplicate texts and rows get the same decision;
    choosing among them is left to deduplication. Null ids sort last, and texts that tie for the smallest id all
    keep a line. A null text has no words, and rows with a null host count as one host. Blank lines are neither
    counted nor removed. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    profiles = profile_texts(documents, host_col)
    removals = Lookup(
        _find_lines_to_remove(deduplicate_profiles(profiles, limits), limits),
        limits.broadcast_bytes,
    )
    n_words = col("n_words")
    n_removed_words = coalesce("n_removed_words", lit(0))
    removed_lines = coalesce("removed_lines", array())
    depleted = n_words - n_removed_words < limits.min_left_share * n_words
    base_failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    return removals.join(profiles, "text_id", col("row_no"), "left").select(
        "doc_id",
        *METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~depleted).alias("kept"),
        depleted.alias("depleted"),
        size(removed_lines).cast("long").alias("n_removed_lines"),
        n_removed_words.alias("n_removed_words"),
        removed_lines.alias("removed_lines"),
        "text_id",
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(window_starts(lines, 1), line_numbers),
            lambda index: lines[index],
        )

    return when(
        size(line_numbers) > 0,
        array_join(bind_once(split(text, "\n"), filter_lines), "\n"),
    ).otherwise(text)


def filter_by_quality(
    documents: DataFrame,
    host_col: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the documents that pass `assess_quality`, with boilerplate lines removed and input columns preserved."""
    affected = assess_quality(documents, host_col, limits).filter(
        "NOT kept OR n_removed_lines > 0"
    )
    decisions = affected.select(
        struct("doc_id", "text_id").alias("key"), "kept", "removed_lines"
    ).distinct()
    rows = documents.select(
        struct("doc_id", _text_id(host_col)).alias("key"), struct("*").alias("document")
    )
    accepted = rows.join(
        Lookup(decisions, limits.broadcast_bytes).side, "key", "left"
    ).filter("kept IS NOT FALSE")
    cleaned = accepted.select(
        "document",
        _remove_lines(col("document.text"), col("removed_lines")).alias("text"),
    )
    return cleaned.select(
        inline(array(with_text(col("document"), col("text"), documents.columns)))
    )
