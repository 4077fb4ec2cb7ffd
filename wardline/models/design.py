"""Regression input, aggregated into cells: patient and event counts per combination of term values."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, pmod, xxhash64

from wardline.models.kernels import TrialPoints
from wardline.sources.workspace import materialize, estimate_task_count

# Fewer cells than this do not justify the overhead of a separate task.
CELLS_PER_TASK = 100_000
# Split skewed keys into salt buckets small enough to fit several per task, which balances the load.
PARTS_PER_TASK = 4

Terms = Mapping[str, Column]


@dataclass(frozen=True)
class PopulationStats:
    """Patient and event counts for one model, with the rounded mean and the range of each term."""

    patients: int
    events: int
    centre: np.ndarray
    spread: np.ndarray


def value_columns(size: int) -> list[str]:
    """Return the names of the cell columns that hold term values."""
    return [f"x{i}" for i in range(size)]


def count_cells(
    rows: DataFrame,
    terms: Terms,
    keys: Sequence[Column | str] = (),
    outcome: str = "event",
) -> DataFrame:
    """Count `patients` and `events` grouped by `keys` and term values, dropping rows with a null term."""
    value_exprs = dict(
        zip(value_columns(len(terms)), (term.cast("double") for term in terms.values()))
    )
    return (
        rows.withColumns(value_exprs)
        .dropna(subset=list(value_exprs))
        .groupBy(*keys, *value_exprs)
        .agg(count("*").alias("patients"), count_if(col(outcome) == 1).alias("events"))
    )


def _summarize_cells(
    cells: DataFrame, keys: Sequence[str], size: int, intercept: bool
) -> DataFrame:
    """Return each model's cell count, maximum cells per key, patient and event counts, and term means and ranges."""
    value_cols = value_columns(size)
    counts = ["sum(patients) AS patients", "sum(events) AS events"]
    agg_templates = {"sum": "sum(patients * {})", "min": "min({})", "max": "max({})"}
    term_aggs = [
        f"{template.format(x)} AS {name}_{x}"
        for x in value_cols
        for name, template in agg_templates.items()
    ]
    per_key = cells.groupBy(*keys).agg(
        *map(expr, ["count(*) AS cells", *counts, *term_aggs])
    )
    centres = [f"sum(sum_{x}) / sum(patients)" for x in value_cols]
    spreads = [f"max(max_{x}) - min(min_{x})" for x in value_cols]
    if intercept:
        centres[0], spreads[0] = "0D", "1D"
    stats = [
        f"array({', '.join(centres)}) AS centre",
        f"array({', '.join(spreads)}) AS spread",
    ]
    return per_key.groupBy("model").agg(
        *map(expr, ["sum(cells) AS cells", "max(cells) AS largest", *counts, *stats])
    )


def _round_means(means: Sequence[float], spreads: Sequence[float]) -> np.ndarray:
    """Round each mean to about 1/1000 of its term's range so that centring does not depend on summation order."""
    resolution = np.ldexp(1.0, np.frexp(spreads)[1] - 10)
    return np.round(means / resolution) * resolution


class Design:
    """Cells from `count_cells`, checkpointed as `stored` and repartitioned for iterative fitting as `cells`.

    An optional zero-based `model` column identifies multiple models with the same terms. These are
    fitted together and share each pass over the data.
    """

    def __init__(
        self,
        cells: DataFrame,
        terms: Sequence[str],
        num_models: int = 1,
        intercept: bool = False,
    ):
        """Checkpoint and partition the cells. If `intercept` is set, the first term must be the constant 1."""
        self.terms = list(terms)
        self.stored = stored = materialize(
            cells if "model" in cells.columns else cells.selectExpr("0 AS model", "*")
        )
        self.populations = [
            PopulationStats(0, 0, np.zeros(len(terms)), np.zeros(len(terms)))
        ] * num_models
        value_cols = value_columns(len(terms))
        keys = [
            name
            for name in stored.columns
            if name not in (*value_cols, "patients", "events")
        ]
        summaries = _summarize_cells(stored, keys, len(terms), intercept).collect()
        for model, _, _, patients, events, centre, spread in summaries:
            self.populations[model] = PopulationStats(
                patients, events, _round_means(centre, spread), np.array(spread)
            )
        max_cells_per_key = max((summary.largest for summary in summaries), default=0)
        self.tasks = estimate_task_count(
            cells.sparkSession,
            sum(summary.cells for summary in summaries),
            CELLS_PER_TASK,
        )
        # Co-locate each key's cells to keep partial aggregates small. If a key is skewed, salt by term values.
        salt = pmod(
            xxhash64(*value_cols),
            lit(1 + PARTS_PER_TASK * max_cells_per_key // CELLS_PER_TASK),
        )
        # Partition and sort by cell values only, so that the estimates are exactly reproducible.
        self.cells = stored.repartition(self.tasks, *keys, salt).sortWithinPartitions(
            *stored.columns
        )

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Cache the cells between passes. Partitions lost with an executor are recomputed from the checkpoint."""
        self.cells.persist()
        try:
            yield
        finally:
            self.cells.unpersist()

    def trials(self, points: Mapping[int, np.ndarray]) -> tuple[DataFrame, TrialPoints]:
        """Return the cells and `TrialPoints` for `points`, which maps each model to one coefficient row per trial."""
        num_models = len(self.populations)
        counts = np.array([len(points.get(model, ())) for model in range(num_models)])
        centres = np.tile(
            [population.centre for population in self.populations], (counts.max(), 1)
        )
        coefficients = np.zeros_like(centres)
        for model, rows in points.items():
            coefficients[model::num_models][: len(rows)] = rows
        return self.cells.filter(
            f"model IN ({', '.join(map(str, points))})"
        ), TrialPoints(centres, coefficients, counts)
