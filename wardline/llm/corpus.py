"""Column expressions and row helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    greatest,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

# Words are delimited by ASCII whitespace. Normalized words are runs of ASCII alphanumerics and non-ASCII characters.
# Separators are listed individually because Java regexes use a lookup table for those but test ranges sequentially.
WORD_PATTERN = r"[^ \t\n\x0B\f\r]+"
NORMALIZED_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(col_name).cast("string"), lit(""))


def decodable_text(col_name: str = "text") -> Column:
    """Like `text_or_empty`, but replace invalid UTF-8, which Spark allows but Python cannot decode, with U+FFFD."""
    return make_valid_utf8(text_or_empty(col_name))


def row_key() -> Column:
    """Build a join key that identifies a document even if its ID is null or shared with a different text."""
    return struct(
        col("doc_id").alias("doc_id"), xxhash64(text_or_empty()).alias("text_hash")
    )


def hash128(*cols: Column | str) -> Column:
    """Compute a 128-bit hash as a `(high, low)` struct, for datasets where 64-bit hashes would collide."""
    return struct(xxhash64(*cols).alias("high"), xxhash64(lit(1), *cols).alias("low"))


def wrap_with_row_key(documents: DataFrame) -> DataFrame:
    """Wrap each row as `(row_key, document)` so input columns cannot collide with intermediate columns."""
    return documents.select(row_key().alias("row_key"), struct("*").alias("document"))


def with_text(document: Column, text: Column, columns: list[str]) -> Column:
    """Replace the text in the `document` struct. If it changed and `columns` includes `n_chars`, update that too."""
    updated = document.withField("text", text)
    if "n_chars" in columns:
        updated = updated.withField("n_chars", length(text))
    return when(text.eqNullSafe(document["text"]), document).otherwise(updated)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ASCII-only text uses `lower`, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of `pattern`, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def normalized_words(col_name: str = "text") -> Column:
    """Split text into words, dropping ASCII punctuation and lowercasing A-Z. Null yields an empty array."""
    return words(ascii_lower(text_or_empty(col_name)), NORMALIZED_WORD_PATTERN)


def min_count_for_fraction(total: Column, fraction: float) -> Column:
    """Return the smallest count that is at least `fraction` of `total`."""
    return ceil(F.round(total * fraction, 9)).cast("int")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for each element."""
    return transform(array(value), lambda x: func(x))[0]


def window_starts(items: Column, width: Column | int) -> Column:
    """Return the zero-based start of each sliding window of `width` items, or an empty array if none fits."""
    return when(size(items) >= width, sequence(lit(0), size(items) - width)).otherwise(
        array()
    )


def covered_length(spans: Column) -> Column:
    """Return the length of the union of the half-open `(start, end)` spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        added_length = greatest(max_end - greatest(acc["reach"], span["start"]), lit(0))
        return struct(
            max_end.alias("reach"), (acc["total"] + added_length).alias("total")
        )

    zero = lit(0).cast("long")
    return aggregate(
        sort_array(spans), struct(zero.alias("reach"), zero.alias("total")), merge_span
    )["total"]
