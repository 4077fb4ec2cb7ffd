"""Bitmap encoding of the code sets present in a group of diagnoses, with one bit per set.

Disease flags depend only on which of a few code sets a patient matches. That fits in one or two
integers, merged with bitwise OR. The largest table is therefore scanned once and partially aggregated
before its only shuffle, and the state per patient is constant regardless of diagnosis count.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lit,
    substring,
    when,
)

from wardline.functions.codes import CodeSet
from wardline.operators.joins import lookup_join
from wardline.sources.literals import literal_frame

_BITS_PER_WORD = 63


def match_patterns(
    diagnoses: DataFrame, patterns: DataFrame, prefix_lengths: Collection[int]
) -> DataFrame:
    """Join each diagnosis to the `(pattern, is_prefix, ...)` rows that its `concept_code` matches.

    An equi-join narrows down the candidate patterns, using a join key truncated to the shortest prefix
    length. The empty prefix, which matches every code, is looked up separately.
    """
    key_length = min(filter(None, prefix_lengths), default=None)

    def join_key(name: str) -> Column:
        return substring(name, 1, key_length) if key_length else col(name)

    probe_key = (
        explode(array(join_key("concept_code"), lit("")))
        if 0 in prefix_lengths
        else join_key("concept_code")
    )
    candidates = lookup_join(
        diagnoses.withColumn("_start", probe_key),
        patterns.withColumn("_start", join_key("pattern")),
        ["_start"],
        "inner",
    )
    is_match = expr(
        "if(is_prefix, startswith(concept_code, pattern), concept_code = pattern)"
    )
    return candidates.filter(is_match).drop("_start", "pattern", "is_prefix")


class RuleTable:
    """Any number of code sets, stored as `rows` of `pattern`, `is_prefix` and the `rule` that a match triggers.

    Only the prefix lengths and a fingerprint are collected to the driver.
    """

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self.prefix_lengths, self.fingerprint = (
            rows.coalesce(1)
            .selectExpr(
                "collect_set(length(pattern)) FILTER (WHERE is_prefix)",
                "string(sum(CAST(xxhash64(*) AS decimal(20))))",
            )
            .first()
        )


class CodeBitmapLayout:
    """A mapping of code sets to bit positions in the bigint columns named by `words`."""

    def __init__(self, code_sets: Iterable[CodeSet]):
        self.code_sets = tuple(dict.fromkeys(code_sets))
        self._places = {
            code_set: position for position, code_set in enumerate(self.code_sets)
        }
        self.words = [
            f"code_bits_{i}"
            for i in range(max(-(-len(self.code_sets) // _BITS_PER_WORD), 1))
        ]

    def encode(self, diagnoses: DataFrame, rules: RuleTable | None = None) -> DataFrame:
        """Replace `concept_code` with the bitmap or `rule` of each matching pattern. Unmatched codes are dropped."""
        pattern_rows = [
            (pattern, is_prefix, position)
            for code_set, position in self._places.items()
            for is_prefix, entries in (
                (False, code_set.codes),
                (True, code_set.prefixes),
            )
            for pattern in entries
        ]
        patterns = literal_frame(
            diagnoses.sparkSession,
            pattern_rows,
            "pattern string, is_prefix boolean, place int",
        )
        prefix_lengths = {
            len(pattern) for pattern, is_prefix, _ in pattern_rows if is_prefix
        }
        if rules:
            patterns = patterns.unionByName(rules.rows, allowMissingColumns=True)
            prefix_lengths.update(rules.prefix_lengths)
        mask = f"shiftleft(1L, place % {_BITS_PER_WORD})"
        word_exprs = [
            f"if(place div {_BITS_PER_WORD} = {i}, {mask}, 0L) AS {word}"
            for i, word in enumerate(self.words)
        ]
        return (
            match_patterns(diagnoses, patterns, prefix_lengths)
            .selectExpr("*", *word_exprs)
            .drop("concept_code", "place")
        )

    def merged(self, where: Column | None = None) -> list[Column]:
        """Return a bitwise OR aggregate for each bitmap column, optionally limited to rows matching `where`."""
        values = [
            col(word) if where is None else when(where, col(word))
            for word in self.words
        ]
        return [
            coalesce(bit_or(value), lit(0)).alias(word)
            for word, value in zip(self.words, values)
        ]

    def any_set(self) -> Column:
        """Return a predicate that is true if any bit is set."""
        return greatest(lit(0), *self.words) > 0

    def has(self, code_set: CodeSet) -> str:
        """Return a SQL expression that is 1 if the bit for `code_set` is set, else 0."""
        word_index, bit_index = divmod(self._places[code_set], _BITS_PER_WORD)
        return f"int(getbit({self.words[word_index]}, {bit_index}))"
