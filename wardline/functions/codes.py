"""Diagnosis code sets and ATC drug classes."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import lit

_CODE_RANGE_PATTERN = re.compile(r"([A-Z])([0-9]{2,3})-\1([0-9]{2,3})")


def expand_code_range(entry: str) -> list[str]:
    """Expand a range such as 'I60-I62' into individual codes. Return `[entry]` if it is not a range."""
    range_match = _CODE_RANGE_PATTERN.fullmatch(entry)
    if not range_match:
        return [entry]
    letter, first, last = range_match.groups()
    if len(first) != len(last) or first > last:
        raise ValueError(f"{entry!r} is not a block of codes")
    return [
        f"{letter}{number:0{len(first)}d}"
        for number in range(int(first), int(last) + 1)
    ]


def starts_with_any(code: Column, prefixes: Iterable[str]) -> Column:
    """Check whether the code starts with any of the literal prefixes."""
    return reduce(
        operator.or_, (code.startswith(prefix) for prefix in prefixes), lit(False)
    )


@dataclass(frozen=True)
class CodeSet:
    """Diagnosis codes matched exactly (`codes`) or by prefix (`prefixes`), without normalization."""

    codes: tuple[str, ...] = ()
    prefixes: tuple[str, ...] = ()

    @classmethod
    def from_entries(cls, entries: Iterable[str]) -> CodeSet:
        """Build a code set from disease dictionary entries.

        Individual codes match exactly, while a range such as 'C00-C97' matches its categories and
        all their subcodes. Empty entries are placeholders and are ignored.
        """
        unique_entries = sorted(set(entries) - {""})
        return cls(
            codes=tuple(
                entry
                for entry in unique_entries
                if not _CODE_RANGE_PATTERN.fullmatch(entry)
            ),
            prefixes=tuple(
                code
                for entry in unique_entries
                if _CODE_RANGE_PATTERN.fullmatch(entry)
                for code in expand_code_range(entry)
            ),
        )

    def with_subcodes(self) -> CodeSet:
        """Return a code set in which every exact code also matches as a prefix."""
        return CodeSet(prefixes=self.codes + self.prefixes)


ANY_CODE = CodeSet(prefixes=("",))


@dataclass(frozen=True)
class DrugClass:
    """ATC codes that start with any of `prefixes` and none of `excluded`."""

    prefixes: tuple[str, ...]
    excluded: tuple[str, ...] = ()

    def contains(self, code: Column) -> Column:
        """Check whether an uppercase ATC code belongs to this class."""
        is_included = starts_with_any(code, self.prefixes)
        return (
            is_included & ~starts_with_any(code, self.excluded)
            if self.excluded
            else is_included
        )
