"""Cox proportional hazards regression (Cox 1972), with Efron's method for ties and no intercept or penalty.

In each pass, tasks pre-aggregate their cells by trial point, stratum and day. The partial sums are
shuffled by stratum and accumulated into risk sets, and the log-likelihoods are summed across strata.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lead,
    lit,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.types import IntegralType

from wardline.functions.flags import quoted
from wardline.functions.numbers import Z_95, chi_square_p_value
from wardline.models.design import (
    Design,
    PopulationStats,
    Terms,
    count_cells,
    value_columns,
)
from wardline.models.kernels import (
    EventDayStats,
    day_sums,
    compute_event_day_stats,
    totals_by_model,
)
from wardline.models.newton import TOTALS_SCHEMA, Estimate, maximize
from wardline.sources.literals import literal_frame

log = logging.getLogger(__name__)

ReportFn = Callable[[EventDayStats], dict]
Batches = Iterable[pa.RecordBatch]


def _evaluate(
    design: Design, points: Mapping[int, np.ndarray], report_fn: ReportFn, schema: str
) -> DataFrame:
    """Compute event-day statistics at the given coefficients and apply `report_fn` per partition of complete strata."""
    cells, trials = design.trials(points)
    num_terms = len(design.terms)

    def aggregate_cells(batches: Batches) -> Batches:
        return day_sums(trials.repeat(batches), trials.centres, trials.coefficients)

    def evaluate_strata(batches: Batches) -> Batches:
        if partition_batches := list(batches):
            day_stats = compute_event_day_stats(
                pa.concat_batches(partition_batches), num_terms
            )
            if len(day_stats.day):
                yield pa.record_batch(report_fn(day_stats))

    partial_sums = cells.mapInArrow(
        aggregate_cells, "model int, stratum string, time_days int, sums array<double>"
    )
    by_stratum = partial_sums.withColumn("task", spark_partition_id()).repartition(
        design.tasks, "model", "stratum"
    )
    return by_stratum.sortWithinPartitions(
        "model", "stratum", "time_days", "task"
    ).mapInArrow(evaluate_strata, schema)


def partial_likelihood(design: Design, points: Mapping[int, np.ndarray]) -> DataFrame:
    """Return per-partition contributions to each model's partial log-likelihood at each trial point."""
    return _evaluate(design, points, totals_by_model, TOTALS_SCHEMA)


def _stratum_key(columns: Sequence[str] = ()) -> Column:
    return (to_json(struct(*columns)) if columns else lit("")).alias("stratum")


def _prepare_followup(followup: DataFrame) -> DataFrame:
    """Drop rows with a missing time or outcome. Integer days are required to keep per-stratum aggregates small."""
    if not isinstance(followup.schema["time_days"].dataType, IntegralType):
        raise TypeError("time_days has to be a whole number of days")
    return followup.dropna(subset=["time_days", "event"]).withColumn(
        "time_days", col("time_days").cast("int")
    )


def _get_coef_and_se(estimate: Estimate, idx: int) -> tuple[float | None, float | None]:
    return (
        (None, None)
        if estimate.failure
        else (estimate.coefficients[idx], np.sqrt(estimate.covariance[idx, idx]))
    )


def _with_wald_test(terms: DataFrame) -> DataFrame:
    return terms.selectExpr(
        "*",
        "exp(coef) AS hazard_ratio",
        f"exp(coef - {Z_95}D * se) AS hr_lower",
        f"exp(coef + {Z_95}D * se) AS hr_upper",
        "coef / se AS z",
    ).withColumn("p_value", chi_square_p_value(col("z") ** 2, 1))


@dataclass(frozen=True)
class CoxFit:
    """A fitted model. If it cannot be estimated, `estimate.failure` says why and its numbers are null."""

    design: Design
    estimate: Estimate
    stratified: bool

    @property
    def population(self) -> PopulationStats:
        return self.design.populations[0]

    def table(self, rows: list[tuple], schema: str) -> DataFrame:
        """Create a small result DataFrame in this fit's Spark session."""
        return literal_frame(self.design.cells.sparkSession, rows, schema)

    def evaluate(self, report_fn: ReportFn, schema: str) -> DataFrame:
        """Apply `report_fn` to the event-day statistics at the fitted coefficients."""
        return _evaluate(
            self.design, {0: self.estimate.coefficients[None]}, report_fn, schema
        )

    def summary(self) -> DataFrame:
        """Return each term's coefficient, standard error, hazard ratio with 95% confidence interval, and Wald test."""
        rows = [
            (term, *_get_coef_and_se(self.estimate, i))
            for i, term in enumerate(self.design.terms)
        ]
        return _with_wald_test(self.table(rows, "term string, coef double, se double"))


def _fit(cells: DataFrame, terms: Terms, stratified: bool) -> CoxFit:
    design = Design(cells, list(terms))
    (estimate,) = maximize(design, partial_likelihood)
    if estimate.failure:
        log.warning(
            "the Cox model of %s cannot be estimated: %s",
            ", ".join(terms),
            estimate.failure,
        )
    return CoxFit(design, estimate, stratified)


def fit_cox(followup: DataFrame, terms: Terms, strata: Sequence[str] = ()) -> CoxFit:
    """Fit a Cox model of `time_days` and `event` on the numeric `terms`, with one baseline hazard per stratum."""
    return _fit(
        count_cells(
            _prepare_followup(followup), terms, [_stratum_key(strata), "time_days"]
        ),
        terms,
        bool(strata),
    )


def fit_cox_on_periods(periods: DataFrame, terms: Terms) -> CoxFit:
    """Fit a Cox model with time-varying covariates. Best suited to low-cardinality terms.

    Each row is a patient's period from `first_day` through `time_days`, with `event` 1 if it ends in
    death. A running sum of entries and exits gives the number at risk by term values and day, and each
    day becomes its own stratum. The fit's `population.patients` therefore counts person-days.
    """
    value_cols = value_columns(len(terms))
    entry_sql = "first_day, patients, 0L"
    event_sql = "time_days, 0L, events"
    exit_sql = "time_days + 1, -patients, 0L"
    risk_set_changes = count_cells(
        _prepare_followup(periods), terms, ["first_day", "time_days"]
    ).selectExpr(
        *value_cols,
        f"stack(3, {entry_sql}, {event_sql}, {exit_sql}) AS (since, net, events)",
    )
    window = Window.partitionBy(*value_cols).orderBy("since")
    daily = (
        risk_set_changes.groupBy(*value_cols, "since")
        .agg(F.sum("net").alias("net"), F.sum("events").alias("events"))
        .withColumns(
            {"patients": F.sum("net").over(window), "until": lead("since").over(window)}
        )
        .filter("patients > 0")
        .selectExpr("*", "explode(sequence(int(since), int(until) - 1)) AS time_days")
        .withColumn("events", expr("if(time_days = since, events, 0)"))
    )
    return _fit(
        daily.select(
            _stratum_key(["time_days"]), "time_days", *value_cols, "patients", "events"
        ),
        terms,
        True,
    )


def univariable_screen(followup: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Fit one univariable Cox model per variable in shared passes, each excluding patients missing that variable."""
    values_sql = ", ".join(f"double({quoted(name)})" for name in variables)
    unpivot_sql = f"posexplode(array({values_sql})) AS (model, value)"
    unpivoted = _prepare_followup(followup).selectExpr(
        "time_days", "event", unpivot_sql
    )
    cells = count_cells(
        unpivoted, {"value": col("value")}, ["model", _stratum_key(), "time_days"]
    )
    design = Design(cells, ["value"], len(variables))
    rows = []
    for name, population, estimate in zip(
        variables, design.populations, maximize(design, partial_likelihood)
    ):
        if estimate.failure:
            log.warning(
                "the Cox model of %s cannot be estimated: %s", name, estimate.failure
            )
        rows.append(
            (
                name,
                population.patients,
                population.events,
                *_get_coef_and_se(estimate, 0),
            )
        )
    schema = "term string, patients bigint, events bigint, coef double, se double"
    return _with_wald_test(literal_frame(followup.sparkSession, rows, schema))
