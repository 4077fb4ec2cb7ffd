"""Pipeline that converts raw documents into packed training sequences.

Each stage reads the previous stage's output and is written as Parquet before the next begins.
All stages except the last preserve their input columns, regardless of column names. Every stage accepts nulls in
any column, processes texts of any length without truncation, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.llm.corpus import read_table
from wardline.llm.decontamination import drop_contaminated
from wardline.llm.packing import assemble_sequences
from wardline.llm.quality import filter_by_quality
from wardline.llm.queries import CONTEXT_TOKENS, PADDING_ID, training_pieces
from wardline.llm.secret_scan import redact_secrets
from wardline.llm.simhash import drop_near_duplicates
from wardline.llm.stages import run_stages
from wardline.sources.workspace import resolve_output_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents that are short, repetitive or lose too much content.

    The first document in a group of near-duplicates keeps its content. Null and empty texts count as short.
    Duplicate rows are kept or dropped together, and null sources are treated as a single source.
    """
    return filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the lowest id in each group of near-duplicates.

    Null and empty texts form one group. Null ids sort last, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the `benchmark` table in `sf_dir`.

    Null and empty texts never match and are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact every credential, preserving the surrounding text.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into full sequences, with similar documents adjacent.

    A null or empty text yields only the EOS token. Ties are broken by id, and duplicate rows are each packed.
    """
    return training_pieces(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_scans", secret_scans),
    ("packing", packing),
]


def sequences(spark: SparkSession, pieces: DataFrame, sf_dir: str) -> DataFrame:
    """Assemble the packed pieces into padded training sequences."""
    return assemble_sequences(pieces, PADDING_ID, CONTEXT_TOKENS)


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline on the `documents` table in `sf_dir` and return the packed pieces.

    Each stage's output, including the final padded `sequences`, is saved under its name in `output_dir`, which
    defaults to a new subdirectory of the session's shared directory. A rerun with the same output directory and
    inputs skips completed work.
    """
    steps = [*STAGES, ("sequences", sequences)]
    return run_stages(
        spark,
        sf_dir,
        ["documents", "benchmark"],
        steps,
        resolve_output_dir(spark, output_dir),
    )["packing"]
