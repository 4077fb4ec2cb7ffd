"""Helpers for 0/1 indicator columns and value recoding."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, when


def quoted(name: str) -> str:
    """Quote a column name with backticks, since names from a dictionary may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def any_flag(flags: Iterable[str]) -> Column:
    """Return 1 if any of the flag columns is 1, otherwise 0."""
    columns = [quoted(flag) for flag in flags]
    return greatest(lit(0), *columns) if columns else lit(0)


def recode(value: Column, mapping: Mapping) -> Column:
    """Map values by exact match against `mapping`. Unmapped values become null."""
    return coalesce(*(when(value == old, new) for old, new in mapping.items()))
