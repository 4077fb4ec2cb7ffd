"""Inverse probability of treatment weighting (IPTW) using unpenalised logistic regression."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, when

from wardline.models.design import Design, Terms, count_cells
from wardline.models.kernels import logistic_totals, to_list_array
from wardline.models.newton import TOTALS_SCHEMA, maximize

log = logging.getLogger(__name__)


def _evaluate_likelihood(design: Design, points: Mapping[int, np.ndarray]) -> DataFrame:
    cells, trials = design.trials(points)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        for batch in trials.repeat(batches):
            totals[batch["model"][0].as_py()] += logistic_totals(
                batch, trials.centres, trials.coefficients
            )
        if totals:
            yield pa.record_batch(
                {
                    "key": list(totals),
                    "totals": to_list_array(np.array(list(totals.values()))),
                }
            )

    return cells.mapInArrow(aggregate_partition, TOTALS_SCHEMA)


def fit_log_odds(df: DataFrame, outcome: str, terms: Terms) -> Column | None:
    """Fit a logistic model of `outcome` and return its log odds expression, or None if there is no unique finite fit.

    MLlib is not used because its solvers return arbitrary large coefficients instead of reporting separation.
    """
    terms = {"intercept": lit(1), **terms}
    design = Design(
        count_cells(df, terms, outcome=outcome), list(terms), intercept=True
    )
    (estimate,) = maximize(design, _evaluate_likelihood)
    if estimate.failure:
        log.warning(
            "the logistic model of %s cannot be estimated: %s",
            outcome,
            estimate.failure,
        )
        return None
    fitted_terms = zip(
        terms.values(),
        design.populations[0].centre.tolist(),
        estimate.coefficients.tolist(),
    )
    return sum(
        (term - centre) * coefficient for term, centre, coefficient in fitted_terms
    )


def with_treatment_weights(
    df: DataFrame, treatment_col: str, confounders: Terms
) -> DataFrame:
    """Add `weight`, the inverse fitted probability of the patient's treatment group. Return no rows if the fit fails."""
    log_odds = fit_log_odds(df, treatment_col, confounders)
    if log_odds is None:
        return df.filter(lit(False)).withColumn("weight", lit(1.0))
    return df.withColumn(
        "weight", 1 + exp(when(col(treatment_col) == 1, -log_odds).otherwise(log_odds))
    )
