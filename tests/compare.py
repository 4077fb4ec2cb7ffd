"""Helpers for comparing Spark results with expected rows, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from wardline.sources.schemas import SCHEMAS

# Accepted Spark types for each DuckDB type. DuckDB widens integers more readily than Spark.
_SPARK_TYPES = {
    **dict.fromkeys(("INTEGER", "BIGINT", "HUGEINT"), ("int", "bigint")),
    "DOUBLE": ("double",),
    "BOOLEAN": ("boolean",),
    "VARCHAR": ("string",),
    "VARCHAR[]": ("array<string>",),
    "DATE": ("date",),
    "TIMESTAMP": ("timestamp_ntz",),
}


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple):
        return repr([value for value in row if not isinstance(value, float)]), [
            v for v in row if isinstance(v, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance=1e-7,
):
    """Assert that the rows match in any order, including duplicates; floats may differ by the relative tolerance."""
    actual, expected = (
        _sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row, [tolerance] * len(actual_row))
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(sql: str, data_dir: str) -> tuple[dict[str, str], list[tuple]]:
    """Run `sql` in DuckDB over the tables in `data_dir` and return the column types by name and the rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = conn.sql(sql)
        return dict(zip(result.columns, map(str, result.types))), result.fetchall()


def run_sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    """Return the result of `run_sql` as a pandas DataFrame for brute-force calculations."""
    column_types, rows = run_sql(sql, data_dir)
    return pd.DataFrame(rows, columns=list(column_types))


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `actual` has the same columns, types and rows as `sql` run over the tables in `data_dir`."""
    column_types, rows = run_sql(sql, data_dir)
    assert actual.columns == list(column_types)
    assert not [
        (name, dtype, column_types[name])
        for name, dtype in actual.dtypes
        if dtype not in _SPARK_TYPES[column_types[name]]
    ]
    assert_rows_equal(actual, rows)
