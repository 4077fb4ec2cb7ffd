"""Jobs that run each corpus operator on a directory of tables with its production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    substring_index,
)

from wardline.llm.corpus import read_table
from wardline.llm.decontamination import measure_contamination
from wardline.llm.language_id import fit_language_model, identify_languages
from wardline.llm.license_notices import KEY_PHRASES, notice_table
from wardline.llm.license_scan import distinct_labels, scan_licenses
from wardline.llm.packing import pack_documents
from wardline.llm.prefix_trie import build_trie, number_turns, with_turn_texts
from wardline.llm.quality import assess_quality
from wardline.llm.secret_scan import BASE_KINDS, format_findings, find_secrets
from wardline.llm.simhash import near_duplicate_groups
from wardline.llm.substring_dedup import remove_repeated_substrings
from wardline.llm.token_counts import count_tokens
from wardline.llm.url_filter import classify_urls
from wardline.llm.warc import read_archives, write_archives
from wardline.llm.whitening import deduplicate_vectors, fit_whitening, whiten
from wardline.sources.literals import literal_frame
from wardline.sources.workspace import resolve_output_dir

CONTEXT_TOKENS = 2048
COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
PADDING_ID = 0

# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Advertising, adult, gambling and spam sites, which are blocked when no URL rule applies.
BLOCKED_SITES = (
    "ads-track",
    "adult-x",
    "casino-win",
    "cheap-pills",
    "free-bets",
    "spam-farm",
)
# The same site can appear under any of these domain suffixes.
SITE_SUFFIXES = ("example.com", "example.net", "example.org")
BLOCKED_DOMAINS = tuple(
    f"{site}.{suffix}" for site in BLOCKED_SITES for suffix in SITE_SUFFIXES
)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the model's context length."""
    counts = count_tokens(read_table(spark, sf_dir, "documents"), COUNTING_TOKENIZER)
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks", "n_widenings"
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, how much of it is source boilerplate, and whether it is kept."""
    return assess_quality(read_table(spark, sf_dir, "documents")).drop(
        "removed_lines", "text_id"
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule or blocklisted domain."""
    rules = literal_frame(spark, URL_RULES, "host string, path string, verdict string")
    domains = literal_frame(spark, zip(BLOCKED_DOMAINS), "host string")
    return classify_urls(read_table(spark, sf_dir, "pages"), rules, domains)


def training_pieces(documents: DataFrame) -> DataFrame:
    """Return the pieces of the packed training sequences, with their token ids and a CRC32 checksum of the ids."""
    pieces = pack_documents(
        documents, PACKING_TOKENIZER, END_OF_DOCUMENT_ID, CONTEXT_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "ids",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    return training_pieces(read_table(spark, sf_dir, "documents")).drop("ids")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark items, with a count and digest of the matching items."""
    metrics = measure_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return metrics.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read back, verify and return the records."""
    archive_dir = resolve_output_dir(spark, output_dir)
    write_archives(read_table(spark, sf_dir, "pages"), archive_dir)
    digest = substring_index("payload_digest", ":", -1).alias("payload_digest")
    records = read_archives(spark, archive_dir, keep_payloads=False)
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from model training."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the counts and spans of the credentials found in each document."""

    def filter_by_kind(*kinds: str):
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    return find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_findings(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
        size(filter_by_kind("password")).cast("long").alias("n_password"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a digest of the remaining text."""
    return remove_repeated_substrings(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def conversation_trie(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every distinct conversation prefix, with its last turn and the amount of text saved by sharing it."""
    conversations = read_table(spark, sf_dir, "conversations")
    return with_turn_texts(
        build_trie(number_turns(conversations)).nodes, conversations
    ).drop("node", "turn")


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each embedding onto the 16 principal components of the distinct vectors, scaled to unit variance."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return whiten(embeddings, fit_whitening(deduplicate_vectors(embeddings))).drop(
        "embedding"
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences each document mentions and the positions of exact matches of the three key phrases."""
    phrases = [text for _, text in KEY_PHRASES]
    exact_matches = F.filter(
        "findings",
        lambda finding: finding.template.text.isin(phrases) & (finding.n_quotes > 0),
    )
    return scan_licenses(
        read_table(spark, sf_dir, "documents"), notice_table(spark)
    ).select(
        "doc_id",
        "n_words",
        aggregate(
            exact_matches.n_quotes,
            lit(0).cast("long"),
            lambda total, count: total + count,
        ).alias("n_base"),
        array_min(exact_matches.first_quote).alias("first_word"),
        array_max(exact_matches.last_quote).alias("last_word"),
        array_join(distinct_labels(exact_matches), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )
