"""k-anonymity by multidimensional partitioning (LeFevre et al., "Mondrian", 2006).

Patients are first aggregated into cells, one per combination of quasi-identifiers. Only the cells are partitioned, so
a stratum's task size is bounded by the distinct ages and years, regardless of its patient count.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardline.operators.joins import lookup_join

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _find_balanced_split(
    values: np.ndarray, counts: np.ndarray, k: int
) -> np.ndarray | None:
    """Return a mask of cells at or below the most balanced threshold, or None if no split leaves `k` rows per side."""
    levels, level_indices = np.unique(values, return_inverse=True)
    cumulative_counts = np.bincount(level_indices, counts).cumsum()
    min_side_counts = np.minimum(
        cumulative_counts, cumulative_counts[-1] - cumulative_counts
    )
    return (
        values <= levels[min_side_counts.argmax()]
        if min_side_counts.max() >= k
        else None
    )


def _partition_cells(
    points: np.ndarray, counts: np.ndarray, k: int
) -> Iterator[np.ndarray]:
    """Yield cell indices per group, repeatedly splitting on the splittable dimension of widest normalised range."""
    scale = np.maximum(np.ptp(points, axis=0), 1)
    stack = [np.arange(len(points))]
    while stack:
        cells = stack.pop()
        dims_by_range = np.argsort(
            -np.ptp(points[cells], axis=0) / scale, kind="stable"
        )
        splits = (
            _find_balanced_split(points[cells, dim], counts[cells], k)
            for dim in dims_by_range
        )
        if (
            left_mask := next((split for split in splits if split is not None), None)
        ) is None:
            yield cells
        else:
            stack += [cells[left_mask], cells[~left_mask]]


def bound_columns(range_prefixes: Mapping[str, str]) -> list[str]:
    """Return the names of the lower and upper bound columns added by `with_anonymous_groups`."""
    return [
        f"{prefix}_{side}"
        for prefix in range_prefixes.values()
        for side in ("low", "high")
    ]


def with_anonymous_groups(
    df: DataFrame, strata: Sequence[str], range_prefixes: Mapping[str, str], k: int
) -> DataFrame:
    """Partition each stratum into non-overlapping groups of at least `k` rows, until no group can be split further.

    `range_prefixes` maps the integer columns to generalise to output prefixes: `<prefix>_low` and `<prefix>_high` hold
    the group's range. These and `group_size` are null where a stratum is too small to be `released`. The columns in
    `strata` and `range_prefixes` must not contain nulls.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    cells = df.groupBy(*strata, *range_prefixes).count()
    bound_cols = bound_columns(range_prefixes)

    def partition_stratum(stratum: pa.Table) -> pa.Table:
        points = np.column_stack([stratum[name] for name in range_prefixes])
        counts = stratum["count"].to_numpy()
        ranges = np.zeros((len(points), len(range_prefixes), 2), np.int32)
        sizes = np.zeros_like(counts)
        for group in _partition_cells(points, counts, k):
            ranges[group] = np.column_stack(
                [points[group].min(axis=0), points[group].max(axis=0)]
            )
            sizes[group] = counts[group].sum()
        new_cols = [*np.ascontiguousarray(ranges.reshape(len(points), -1).T), sizes]
        return pa.table(
            [*stratum.columns, *new_cols],
            [*stratum.column_names, *bound_cols, "group_size"],
        ).filter(sizes >= k)

    schema = ", ".join(
        [
            cells.schema.toDDL(),
            *(f"{name} int" for name in bound_cols),
            "group_size bigint",
        ]
    )
    groups = (
        cells.groupBy(*strata).applyInArrow(partition_stratum, schema).drop("count")
    )
    joined = lookup_join(df, groups, [*strata, *range_prefixes], "left")
    return joined.select(
        *df.columns,
        col("group_size").isNotNull().alias("released"),
        *bound_cols,
        "group_size",
    )


def validate_k_anonymity(
    release: DataFrame, quasi_identifiers: Sequence[str], k: int
) -> None:
    """Raise ValueError if any combination of `quasi_identifiers` occurs in fewer than `k` rows."""
    if (
        violation_count := release.groupBy(*quasi_identifiers)
        .count()
        .filter(col("count") < k)
        .count()
    ):
        raise ValueError(
            f"{violation_count} groups of the release have fewer than {k} rows; do not share it"
        )
