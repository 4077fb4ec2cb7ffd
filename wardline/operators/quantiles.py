"""Exact quantiles from frequency tables.

Ages and scores have low cardinality, so rows are first counted per value. Only those counts
are sorted, regardless of the number of patients.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when


def with_positions(frequencies: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add cumulative and total counts to `(value, frequency)` rows for the aggregates below, ignoring null values."""
    non_null_count = when(col("value").isNotNull(), col("frequency")).otherwise(0)
    window = Window.partitionBy(*by).orderBy("value")
    return frequencies.withColumns(
        {
            "through": F.sum(non_null_count).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "known": F.sum(non_null_count).over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def _value_at(position: str) -> str:
    return (
        f"CAST(min(value) FILTER (WHERE through > {position} AND known > 0) AS double)"
    )


def nearest_quantile(q: float) -> Column:
    """Return an aggregate for the value nearest to zero-based position (n - 1) * q, rounding half up."""
    return expr(_value_at(f"floor((known - 1) * {q}D + 0.5D)"))


def linear_quantile(q: float) -> Column:
    """Return an aggregate for the linearly interpolated value at zero-based position (n - 1) * q."""
    position = f"(known - 1) * {q}D"
    lower = _value_at(f"floor({position})")
    upper = _value_at(f"ceil({position})")
    return expr(f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))")
