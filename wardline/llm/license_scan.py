"""License notice detection with an exact set-similarity join (based on Xiao et al., "PPJoin", 2008).

Templates and document blocks are treated as token sets, and match if the block meets the containment threshold.
With every set sorted by ascending corpus frequency, a matching pair must share a token in their prefixes (the first
few tokens of each set). Only those pairs become candidates. Length and positional filters prune them, and the
remaining pairs are verified. Only built-in Spark functions are used.

Blocks ignore line breaks because notices can be wrapped arbitrarily. A template's stride is its word count rounded up
to a power of two, with a minimum of 8. Blocks are sliding windows two strides long and one stride apart, so any
passage of the template's length is fully contained in a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wardline.llm.corpus import (
    normalized_words,
    row_key,
    min_count_for_fraction,
    hash128,
)
from wardline.llm.shuffles import BROADCAST_BYTES, Lookup
from wardline.sources.workspace import materialize

CONTAINMENT = 0.8
MIN_STRIDE = 8


def _token_frequencies(
    documents: DataFrame, templates: DataFrame, broadcast_bytes: int
) -> Lookup:
    """Count corpus occurrences of each template token. Other tokens cannot add to an overlap, so they need no rank."""
    tokens = explode(normalized_words()).alias("token")
    vocabulary = Lookup(templates.select(tokens).distinct(), broadcast_bytes)
    corpus_tokens = documents.select(tokens)
    if vocabulary.is_small:
        corpus_tokens = corpus_tokens.join(vocabulary.side, "token", "left_semi")
    counts = vocabulary.rows.join(
        corpus_tokens.groupBy("token").count(), "token", "left"
    )
    return Lookup(counts.fillna(0), broadcast_bytes)


def _build_template_sets(templates: DataFrame, containment: float) -> DataFrame:
    """Deduplicate templates and add their id, tokens (`phrase`), set size, stride and minimum overlap (`needed`)."""
    tokenized = templates.distinct().select(
        hash128("label", "text").alias("template_id"),
        struct("*").alias("template"),
        normalized_words().alias("phrase"),
    )
    size = F.size(array_distinct("phrase"))
    stride = expr(
        f"greatest({MIN_STRIDE}, shiftleft(1, length(bin(size(phrase) - 1))))"
    )
    min_overlap = greatest(min_count_for_fraction(size, containment), lit(1))
    return tokenized.withColumns(
        {"template_size": size, "stride": stride, "needed": min_overlap}
    )


def _rank_tokens_by_frequency(
    token_sets: DataFrame, key_col: str, tokens_col: str, frequencies: Lookup
) -> DataFrame:
    """Explode `tokens_col` into one row per distinct token in `frequencies`, with a zero-based `rank`, rarest first."""
    tokens = token_sets.withColumn("token", explode(array_distinct(tokens_col))).drop(
        tokens_col
    )
    rank = row_number().over(Window.partitionBy(key_col).orderBy("count", "token")) - 1
    ranked = frequencies.join(tokens, "token", col(key_col)).withColumn("rank", rank)
    return ranked.withColumn("probe", struct("stride", "token")).drop(
        "stride", "token", "count"
    )


def _extract_blocks(documents: DataFrame, prefixes: Lookup) -> DataFrame:
    """Return each row's `row_key`, `n_words` and the `blocks` long enough to match a template with the same stride.

    If the prefixes are small enough to broadcast, blocks that contain no prefix token are filtered out early.
    """
    words, size = col("words"), F.size("words")
    tokens = (
        concat_ws(" ", collect_set("probe.token")) if prefixes.is_small else lit("")
    )
    strides = (
        prefixes.rows.groupBy("probe.stride")
        .agg(F.min("needed"), tokens.alias("tokens"))
        .collect()
    )

    def contains_any(word_array: Column, prefix_tokens: str) -> Column:
        return (
            F.size(array_intersect(word_array, split(lit(prefix_tokens), " "))) > 0
            if prefix_tokens
            else lit(True)
        )

    def build_block(stride: int, start: Column) -> Column:
        block_words = F.slice(words, start + 1, 2 * stride)
        return struct(
            lit(stride).alias("stride"),
            start.alias("start"),
            block_words.alias("words"),
        )

    def build_stride_blocks(
        stride: int, min_overlap: int, prefix_tokens: str
    ) -> Column:
        starts = when(
            size >= min_overlap, sequence(lit(0), size - min_overlap, lit(stride))
        ).otherwise(array())
        return F.filter(
            transform(starts, lambda i: build_block(stride, i)),
            lambda b: contains_any(b.words, prefix_tokens),
        )

    empty_blocks = array_repeat(build_block(0, lit(0)), 0)
    blocks = concat(empty_blocks, *(build_stride_blocks(*row) for row in strides))
    blocks = when(
        contains_any(words, " ".join(row.tokens for row in strides).strip()), blocks
    )
    tokenized = documents.select(
        row_key().alias("row_key"), normalized_words().alias("words")
    )
    return materialize(
        tokenized.select(
            "row_key", size.cast("long").alias("n_words"), blocks.alias("blocks")
        )
    )


def _candidates(blocks: DataFrame, prefixes: Lookup, frequencies: Lookup) -> DataFrame:
    """Return the (`block`, `template_id`) pairs that pass the prefix, length and positional filters."""
    size = col("size")
    rank = col("rank")
    min_overlap = col("needed")
    probes = _rank_tokens_by_frequency(blocks, "block", "words", frequencies)
    probes = probes.withColumn("size", count("*").over(Window.partitionBy("block")))
    prefix_matches = prefixes.join(probes, "probe", col("block")).filter(
        (size >= min_overlap) & (rank <= size - min_overlap)
    )
    # After the last shared prefix token, the overlap can grow by at most the length of the shorter suffix.
    suffix_length = least(size - rank, col("template_size") - col("template_rank")) - 1
    pairs = prefix_matches.groupBy("block", "template_id", "needed")
    candidates = pairs.agg(
        (count("*") + F.min(suffix_length)).alias("reachable")
    ).filter(col("reachable") >= min_overlap)
    return candidates.select("block", "template_id")


def _verify_candidates(pairs: DataFrame) -> DataFrame:
    start = col("block.start")
    words = col("words")
    phrase = col("phrase")

    def is_exact_match(position: Column) -> Column:
        offset = position - start
        return (get(words, offset) == phrase[0]) & (
            F.slice(words, offset + 1, F.size(phrase)) == phrase
        )

    matches = pairs.withColumn("shared", array_intersect(phrase, words)).filter(
        F.size("shared") >= col("needed")
    )
    return matches.select(
        "block.row_key",
        start,
        (start + F.size(words)).alias("end"),
        "template",
        sort_array("shared").alias("shared"),
        (F.size("shared") / col("template_size")).alias("containment"),
        F.filter(
            sequence(start, start + col("block.stride") - 1), is_exact_match
        ).alias("quotes"),
    )


def _find_matches(
    documents: DataFrame, templates: DataFrame, containment: float, broadcast_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return per-row word counts and template matches. Scans the corpus twice: for frequencies and for blocks."""
    if not 0 < containment <= 1:
        raise ValueError("containment must lie in (0, 1]")
    templates = templates.select("label", "text").dropna()
    frequencies = _token_frequencies(documents, templates, broadcast_bytes)
    template_sets = Lookup(
        _build_template_sets(templates, containment), broadcast_bytes
    )
    tokens = _rank_tokens_by_frequency(
        template_sets.rows.drop("template"), "template_id", "phrase", frequencies
    )
    prefixes = tokens.filter("rank <= template_size - needed").withColumnRenamed(
        "rank", "template_rank"
    )
    prefixes = Lookup(prefixes, broadcast_bytes)

    doc_blocks = _extract_blocks(documents, prefixes)
    blocks = doc_blocks.select("row_key", inline("blocks")).withColumn(
        "block", struct("row_key", "stride", "start")
    )
    blocks = blocks.select("block", "stride", "words").distinct()
    pairs = _candidates(blocks, prefixes, frequencies).join(
        blocks.drop("stride"), "block"
    )
    return doc_blocks.drop("blocks"), _verify_candidates(
        template_sets.join(pairs, "template_id", col("block"))
    )


def match_templates(
    documents: DataFrame,
    templates: DataFrame,
    containment: float = CONTAINMENT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Match each template (`label`, `text`) to the blocks that contain at least `containment` of its distinct words.

    Returns `row_key`, the block's zero-based `start` and `end` word offsets, the `template`, the `shared` words,
    their fraction of the template (`containment`), and `quotes`: exact match offsets in the block's first stride.

    Matching ignores ASCII case, and ASCII punctuation separates words. Null and empty texts have no words, so they
    match nothing, and templates with a null label are ignored. Duplicate documents and templates count once.
    Texts are never truncated, other columns are ignored, and empty input returns no matches.
    """
    _, matches = _find_matches(documents, templates, containment, broadcast_bytes)
    return matches


def distinct_labels(findings: Column) -> Column:
    """Return the sorted, distinct labels in an array of findings."""
    return sort_array(array_distinct(findings["template"]["label"]))


def _is_best_match(finding: Column) -> Column:
    """Check that a finding is exact or not subsumed by a better one, as related licenses share most of their text."""

    def subsumes_finding(other: Column) -> Column:
        is_better = (F.size(other.shared) > F.size(finding.shared)) | (
            other.containment > finding.containment
        )
        return is_better & (F.size(array_except(finding.shared, other.shared)) == 0)

    return (finding.n_quotes > 0) | ~exists("findings", subsumes_finding)


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame,
    containment: float = CONTAINMENT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `findings`, `labels` and `score` per input row, including null ids and duplicates.

    A finding aggregates one template's results from `match_templates`: the highest `containment` with its `shared`
    words (ties go to the array that sorts last), plus `n_quotes`, `first_quote` and `last_quote`. Its label is
    included if it has an exact match, or if no other finding covers all its words with a larger overlap or higher
    containment. `score` is the highest containment, or 0 if there are no findings.
    """
    rows, matches = _find_matches(documents, templates, containment, broadcast_bytes)
    per_template = matches.groupBy("row_key", "template").agg(
        F.max("containment").alias("containment"),
        F.max(struct("containment", "shared")).shared.alias("shared"),
        F.sum(F.size("quotes")).alias("n_quotes"),
        F.min(array_min("quotes")).cast("long").alias("first_quote"),
        F.max(array_max("quotes")).cast("long").alias("last_quote"),
    )
    finding = struct(*per_template.drop("row_key").columns)
    per_document = per_template.groupBy("row_key").agg(
        sort_array(collect_list(finding)).alias("findings")
    )
    rows = rows.join(per_document, "row_key", "left")
    return rows.withColumn("findings", coalesce("findings", array())).select(
        "row_key.doc_id",
        "n_words",
        "findings",
        distinct_labels(F.filter("findings", _is_best_match)).alias("labels"),
        coalesce(array_max("findings.containment"), lit(0.0)).alias("score"),
    )
