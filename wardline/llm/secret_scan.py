"""Detect and redact credentials in text.

Three regexes produce the base findings: credential assignments, access key IDs and long hexadecimal strings.
A broader scan extracts every value that appears in a credential context, including symbols, and estimates its
guess cost. The attack dictionary is built from the corpus's own word frequencies, so placeholders and common
words in any language score low; the remaining values are reported as passwords.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    explode_outer,
    inline,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from wardline.llm.corpus import decodable_text, text_or_empty, with_text
from wardline.llm.guess_cost import (
    COMMON_DICTIONARY,
    COMMON_WORDS,
    SEGMENT_BITS,
    RankedDictionary,
    guess_bits,
)
from wardline.llm.tasks import ship_library
from wardline.operators.ordering import with_row_number

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "password")
# About a million guesses.
MIN_GUESS_BITS = 20.0
# Words ranked beyond this exceed MIN_GUESS_BITS on their own, so a larger dictionary would flag the same values.
DICTIONARY_WORDS = int(2 ** (MIN_GUESS_BITS - SEGMENT_BITS))

# Maps each base kind to (pattern, minimum secret length). The last capture group is the secret.
_BASE_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
        ),
        8,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile(r"([0-9a-f]{32,})"), 32),
}
_SECRET_NAME_PATTERN = r"(?:pass(?:word|wd|phrase|code)|pwd|secret|token|(?:api|access|secret|private)[_-]?key)"
_SECRET_VALUE_PATTERN = r"""(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\s"']*[^\s"'.,;:)]))"""
# Matches assignments, command-line options, "<name> is <value>" unless the value is a plain word, and URL credentials.
_CREDENTIAL_PATTERN = re.compile(
    rf"""(?ai)(?:{_SECRET_NAME_PATTERN}["']?[ \t]*(?::=|=>|[:=])[ \t]*|--{_SECRET_NAME_PATTERN}[ \t]+|{_SECRET_NAME_PATTERN} is:? (?=["']|[a-z]*[0-9@#$%&*_]))"""
    rf"""{_SECRET_VALUE_PATTERN}|://[^\s/:@]+:([^\s/@]+)@"""
)
_PLACEHOLDER_PATTERN = re.compile(
    r"\$[A-Z_]+|\$\{\w+\}|\{\{[\w. ]+\}\}|<[A-Za-z_ -]+>|\[[A-Z]+\]"
)
# A colon followed by one short, unquoted word, as in "each token: noun", is prose rather than an assignment.
_PROSE_PATTERN = re.compile(r"\w+: +[^\W\d_]{1,7}[!?]*")
# Matches a word in prose. The only credential values that look the same are option values, which are skipped.
_PROSE_WORD_PATTERN = r"--\S+ +\S+| (?<=[\p{L}.,] )(\p{L}{2,32}+)(?![^\s.,;:!?])"
# Any text with a finding matches this, so Arrow's regex engine can filter out most texts before the Python scan.
_PREFILTER_PATTERN = rf"(?i:{_SECRET_NAME_PATTERN})|AKIA|[0-9a-f]{{32}}|://[^/]*@"


class Finding(NamedTuple):
    """A detected secret at code point offsets `[start, end)`. `guess_bits` is set for passwords only.

    For assignments, `lead` is the number of code points from the start of the credential name to the secret.
    """

    kind: str
    start: int
    end: int
    guess_bits: float | None = None
    lead: int = 0


_FINDING_TYPE = pa.struct(
    zip(
        Finding._fields, (pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.int64())
    )
)


def build_corpus_vocabulary(
    documents: DataFrame, max_words: int = DICTIONARY_WORDS
) -> list[str]:
    """Return the `max_words` most frequent prose words that occur at least twice in the corpus.

    Words have 2 to 32 letters and are lowercased; ties are broken lexicographically. Credential values are not
    counted, so a widely copied password does not become a common word. Null texts and empty input yield no words.
    """
    words_df = documents.select(
        explode(regexp_extract_all(text_or_empty(), lit(_PROSE_WORD_PATTERN))).alias(
            "word"
        )
    )
    counts_df = (
        words_df.where("word != ''")
        .groupBy(lower("word").alias("word"))
        .count()
        .where("count > 1")
    )
    ranked_df = with_row_number(counts_df, [desc("count"), "word"], "rank").where(
        col("rank") <= max_words
    )
    return ranked_df.toArrow().sort_by("rank")["word"].to_pylist()


def _broadcast_dictionary(
    documents: DataFrame, dictionary: RankedDictionary | None
) -> Broadcast:
    ship_library(documents.sparkSession)
    dictionary = dictionary or RankedDictionary(
        COMMON_WORDS, build_corpus_vocabulary(documents)
    )
    return documents.sparkSession.sparkContext.broadcast(dictionary)


def _iter_findings(
    text: str, min_guess_bits: float, dictionary: RankedDictionary
) -> Iterator[Finding]:
    for kind, (pattern, min_length) in _BASE_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[1]) >= min_length:
                yield Finding(kind, *match.span(1), lead=match.start(1) - match.start())
    for match in _CREDENTIAL_PATTERN.finditer(text):
        value = match[match.lastindex]
        if _PLACEHOLDER_PATTERN.fullmatch(value) or _PROSE_PATTERN.fullmatch(match[0]):
            continue
        if (bits := guess_bits(value, dictionary)) >= min_guess_bits:
            yield Finding("password", *match.span(match.lastindex), bits)


def scan_text(
    text: str,
    min_guess_bits: float = MIN_GUESS_BITS,
    dictionary: RankedDictionary = COMMON_DICTIONARY,
) -> list[Finding]:
    """Return all findings, sorted by start offset and then by kind. Findings of different kinds may overlap."""
    return sorted(
        _iter_findings(text, min_guess_bits, dictionary),
        key=lambda finding: (finding.start, KINDS.index(finding.kind)),
    )


def _scan_batch(
    texts: pa.Array, min_guess_bits: float, dictionary_bc: Broadcast
) -> Iterator[tuple[str, list[Finding]]]:
    """Yield `(text, findings)` for each row. Texts that fail the prefilter are replaced with an empty string."""
    for row_index, is_candidate in enumerate(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    ):
        text = texts[row_index].as_py() if is_candidate else ""
        yield text, scan_text(text, min_guess_bits, dictionary_bc.value)


def find_secrets(
    documents: DataFrame,
    min_guess_bits: float = MIN_GUESS_BITS,
    dictionary: RankedDictionary | None = None,
) -> DataFrame:
    """Return `doc_id` and the `findings` from `scan_text` for each input row, without shuffling the texts.

    If `dictionary` is omitted, one is built from the common passwords and `build_corpus_vocabulary`.
    Null texts are treated as empty and have no findings. IDs are passed through, so they may be null or duplicated.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    dictionary_bc = _broadcast_dictionary(documents, dictionary)

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                row_findings
                for _, row_findings in _scan_batch(texts, min_guess_bits, dictionary_bc)
            ],
            pa.list_(_FINDING_TYPE),
        )

    scan_udf = arrow_udf(scan, from_arrow_type(pa.list_(_FINDING_TYPE)))
    # The generator blocks predicate pushdown, so filtering on the findings does not evaluate the UDF twice.
    return documents.select(
        "doc_id", explode_outer(array(scan_udf(decodable_text()))).alias("findings")
    )


def format_findings(findings: Column) -> Column:
    """Format findings as comma-separated `kind:start:end`, sorted by start and kind. Assignments include the name."""

    def to_sortable_span(finding: Column) -> Column:
        start = finding["start"] - finding["lead"]
        kind_rank = array_position(lit(list(KINDS)), finding["kind"])
        return struct(
            start,
            kind_rank,
            concat_ws(":", finding["kind"], start, finding["end"]).alias("span"),
        )

    return array_join(sort_array(transform(findings, to_sortable_span))["span"], ",")


def _redact_text(text: str, findings: list[Finding], mask: str) -> str | None:
    segments, redacted_end = [], 0
    for finding in findings:
        if finding.start > redacted_end or not segments:
            segments.append(text[redacted_end : finding.start])
        redacted_end = max(redacted_end, finding.end)
    return mask.join([*segments, text[redacted_end:]]) if findings else None


def redact_secrets(
    documents: DataFrame,
    mask: str = "[SECRET]",
    min_guess_bits: float = MIN_GUESS_BITS,
    dictionary: RankedDictionary | None = None,
) -> DataFrame:
    """Replace the secrets that `find_secrets` detects with `mask`, merging overlapping or adjacent spans.

    Rows with no findings or a null text are returned unchanged.
    """
    dictionary_bc = _broadcast_dictionary(documents, dictionary)

    def redact(texts: pa.Array) -> pa.Array:
        scan_results = _scan_batch(texts, min_guess_bits, dictionary_bc)
        return pa.array(
            [_redact_text(text, findings, mask) for text, findings in scan_results],
            pa.string(),
        )

    redacted_text = arrow_udf(redact, "string")(decodable_text())
    redacted_df = documents.select(
        struct("*").alias("document"), redacted_text.alias("new")
    )
    document = with_text(
        col("document"), coalesce("new", "document.text"), documents.columns
    )
    return redacted_df.select(inline(array(document)))
