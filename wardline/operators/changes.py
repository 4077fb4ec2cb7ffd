"""Incremental merges of new batches into saved tables. Every step is idempotent.

A change set has one row per changed patient, with the full before and after images in the structs `old`
and `new`. `old` is null for an insert and `new` is null for a delete.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from wardline.operators.joins import KeySet
from wardline.sources.keyed_table import KeyedTable
from wardline.sources.results import ResultTable
from wardline.sources.workspace import materialize


def accumulate(
    saved: KeyedTable, rows: DataFrame, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge new rows into a saved summary, reading and writing only their buckets. Return their `patient_id` values.

    `summarize` aggregates raw rows, or earlier summaries, to one row per key. It must be insensitive
    to duplicates, like min and max.
    """
    batch_summary = materialize(summarize(rows))
    if saved.is_new():
        saved.replace(batch_summary)
    else:
        existing = KeySet(batch_summary.select(*saved.keys)).pick(
            saved.read_around(batch_summary), unique=True
        )
        saved.upsert(materialize(summarize(existing.unionByName(batch_summary))))
    return batch_summary.select("patient_id")


def compute_changes(
    saved: KeyedTable,
    patients: DataFrame,
    build: Callable[..., DataFrame],
    *inputs: KeyedTable | DataFrame,
) -> DataFrame:
    """Recompute `patients` by applying `build` to their rows in `inputs`, and return the change set against `saved`.

    Each table is scanned once. The prefilter may include other patients with incomplete rows, so their results
    are dropped at the end. If nothing has been saved yet, all patients are computed.
    """
    patient_ids = patients.select("patient_id")
    affected_keys = KeySet(patient_ids)

    def to_row_struct(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("patient_id", struct("*").alias(name))

    def prefilter(table: KeyedTable | DataFrame) -> DataFrame:
        return affected_keys.narrow(
            table.read_around(patient_ids) if isinstance(table, KeyedTable) else table
        )

    if saved.is_new():
        initial_load = build(
            *(
                table.read() if isinstance(table, KeyedTable) else table
                for table in inputs
            )
        )
        return materialize(
            to_row_struct(initial_load, "new").withColumn(
                "old", when(lit(False), col("new"))
            )
        )
    old = to_row_struct(prefilter(saved), "old")
    new = to_row_struct(build(*map(prefilter, inputs)), "new")
    return materialize(
        affected_keys.pick(
            old.join(new, "patient_id", "full").filter("NOT old <=> new"), unique=True
        )
    )


def merge_action() -> Column:
    """Classify a change as 'inserted', 'updated' or 'removed'."""
    return (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "removed")
        .otherwise("updated")
    )


def _select_change_side(changes: DataFrame, side: str) -> DataFrame:
    return changes.filter(col(side).isNotNull()).select(f"{side}.*")


def save_changes(
    saved: KeyedTable,
    changes: DataFrame,
    metadata: Mapping | None = None,
    view: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Apply a change set to `saved`, rewriting only affected buckets. `view` transforms rows for a derived table."""
    saved.upsert(
        view(_select_change_side(changes, "new")),
        changes.filter("new IS NULL"),
        metadata,
    )


def update_counts(
    counts: ResultTable,
    keys: Sequence[str],
    changes: DataFrame,
    count_fn: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Incrementally update `counts` by `keys`: subtract `count_fn` of the old rows and add that of the new rows.

    Call this before `save_changes`. The last batch ID is stored with the counts, so a retry is not counted twice.
    """
    if counts.note.get("batch") == batch_id:
        return
    new_counts = count_fn(_select_change_side(changes, "new"))
    old_counts = count_fn(_select_change_side(changes, "old"))
    count_cols = [name for name in new_counts.columns if name not in keys]
    partial_counts = new_counts.union(
        old_counts.withColumns({name: -col(name) for name in count_cols})
    )
    if counts.exists():
        partial_counts = partial_counts.unionByName(counts.read())
    totals = partial_counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    counts.replace(
        totals.filter(" OR ".join(f"{name} != 0" for name in count_cols)),
        {"batch": batch_id},
    )
