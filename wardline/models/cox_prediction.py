"""Save a Cox model and predict patient survival from the saved model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit

from wardline.models.cox import CoxFit
from wardline.models.design import Terms
from wardline.sources.results import ResultTable

_MODEL_SCHEMA = (
    "term string, coef double, mean double, time_days int, cumulative_hazard double"
)


def save_model(fit: CoxFit, path: str) -> None:
    """Save the coefficients and the Breslow cumulative baseline hazard, evaluated at the term means.

    Coefficient rows and baseline hazard rows share one table so that they are always replaced together.
    """
    if fit.stratified:
        raise ValueError("a stratified model has no single baseline hazard")
    failure = fit.estimate.failure
    coefficients = (
        [None] * len(fit.design.terms) if failure else fit.estimate.coefficients
    )
    term_rows = zip(fit.design.terms, coefficients, fit.population.centre)
    model_df = fit.table([(*row, None, None) for row in term_rows], _MODEL_SCHEMA)
    if not failure:
        baseline_df = fit.evaluate(
            lambda days: {
                "time_days": days.day[::-1],
                "cumulative_hazard": days.hazard[::-1].cumsum(),
            },
            "time_days int, cumulative_hazard double",
        )
        model_df = model_df.unionByName(baseline_df, allowMissingColumns=True)
    ResultTable(model_df.sparkSession, path).replace(model_df.hint("rebalance"))


def predict_survival(
    patients: DataFrame, terms: Terms, path: str, days: Sequence[int]
) -> DataFrame:
    """Add the uncentred `linear_predictor` and the `survival_<day>` columns. All are null if estimation failed."""
    model_df = ResultTable(patients.sparkSession, path).read()
    term_rows, *hazards = model_df.selectExpr(
        "sort_array(collect_list(struct(term, coef, mean)) FILTER (WHERE term IS NOT NULL))",
        *(
            f"coalesce(max(cumulative_hazard) FILTER (WHERE time_days <= {day}), 0D)"
            for day in days
        ),
    ).first()
    predictor = sum(terms[row.term] * lit(row.coef).cast("double") for row in term_rows)
    relative_risk = exp(
        col("linear_predictor") - sum(row.mean * (row.coef or 0.0) for row in term_rows)
    )
    return patients.withColumn("linear_predictor", predictor).withColumns(
        {
            f"survival_{day}": exp(-hazard * relative_risk)
            for day, hazard in zip(days, hazards)
        }
    )
