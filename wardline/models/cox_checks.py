"""Cox model diagnostics: goodness of fit, the proportional hazards test and bootstrap intervals."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wardline.functions.numbers import chi_square_p_value
from wardline.models.cox import CoxFit, partial_likelihood
from wardline.models.design import Design, value_columns
from wardline.models.kernels import totals_by_power_of_day
from wardline.models.newton import TOTALS_SCHEMA, sum_likelihoods, is_singular, maximize
from wardline.survival.concordance import PAIR_KINDS, concordance, concordance_index

DRAW_BATCH_SIZE = 100_000


def fit_statistics(fit: CoxFit) -> DataFrame:
    """Return one row with patient and event counts, log-likelihoods, AIC, the likelihood-ratio test and the C-index."""
    estimate = fit.estimate
    num_terms = len(fit.design.terms)
    c_index = None if estimate.failure else _compute_concordance(fit)
    row = (
        fit.population.patients,
        fit.population.events,
        estimate.log_likelihood,
        estimate.start_log_likelihood,
    )
    return (
        fit.table(
            [row],
            "patients bigint, events bigint, log_likelihood double, null_log_likelihood double",
        )
        .selectExpr(
            "*",
            f"{2 * num_terms} - 2 * log_likelihood AS aic",
            "2 * (greatest(log_likelihood, null_log_likelihood) - null_log_likelihood) AS lr_statistic",
        )
        .withColumn("lr_p", chi_square_p_value(col("lr_statistic"), num_terms))
        .withColumn("concordance", lit(c_index).cast("double"))
    )


def _compute_concordance(fit: CoxFit) -> float | None:
    coefficients = fit.estimate.coefficients.tolist()
    risk = sum(
        col(x) * coefficient
        for x, coefficient in zip(value_columns(len(coefficients)), coefficients)
    )
    cells = fit.design.stored.withColumns(
        {"risk": risk, "censored": expr("patients - events")}
    )
    pair_totals = [F.sum(kind).alias(kind) for kind in PAIR_KINDS]
    return (
        concordance(cells, "risk", by=["stratum"])
        .agg(*pair_totals)
        .select(concordance_index())
        .first()[0]
    )


def proportional_hazards_test(fit: CoxFit) -> DataFrame:
    """Run a score test for each term's interaction with follow-up time."""
    statistics = (
        [None] * len(fit.design.terms)
        if fit.estimate.failure
        else _time_trend_statistics(fit)
    )
    tests = fit.table(
        list(zip(fit.design.terms, statistics)), "term string, statistic double"
    )
    return tests.withColumn("p_value", chi_square_p_value(col("statistic"), 1))


def _time_trend_statistics(fit: CoxFit) -> list[float | None]:
    """Return the score statistic for each term's time interaction, or None where the information is singular.

    On any given day the interaction is a multiple of the original term, so its derivatives are day-weighted sums.
    """
    num_terms = len(fit.design.terms)
    population = fit.population
    unweighted, by_day, by_day_squared = sum_likelihoods(
        fit.evaluate(totals_by_power_of_day, TOTALS_SCHEMA), num_terms
    ).values()
    statistics = []
    for i in range(num_terms):
        cross_info = by_day.information[:, [i]]
        information = np.block(
            [
                [unweighted.information, cross_info],
                [cross_info.T, by_day_squared.information[i, i]],
            ]
        )
        time_scale = np.sqrt(abs(information[-1, -1] / information[i, i]))
        spread = np.append(population.spread, population.spread[i] * max(time_scale, 1))
        singular = is_singular(information, spread, population.events)
        statistics.append(
            None
            if singular
            else by_day.score[i] ** 2 * np.linalg.inv(information)[-1, -1]
        )
    return statistics


def bootstrap(fit: CoxFit, resamples: int = 200, seed: int = 0) -> DataFrame:
    """Return the bootstrap standard error and 95% percentile interval of each coefficient.

    Uses the Poisson bootstrap: each patient has a Poisson(1) weight, so a cell of n identical
    patients has a Poisson(n) weight. The draws depend only on the cells and the seed. All resamples
    are fitted in shared passes, warm-started from the original estimate.
    """
    estimate, replicates = fit.estimate, []
    if not estimate.failure:
        design = Design(
            _resample_cells(fit.design, resamples, seed), fit.design.terms, resamples
        )
        estimates = maximize(design, partial_likelihood, estimate.coefficients)
        replicates = [refit.coefficients for refit in estimates if not refit.failure]
    rows = []
    for i, term in enumerate(fit.design.terms):
        draws = [coefficients[i] for coefficients in replicates]
        boot_stats = (
            (np.std(draws, ddof=1), *np.quantile(draws, [0.025, 0.975]))
            if len(draws) > 1
            else (None,) * 3
        )
        rows.append(
            (
                term,
                None if estimate.failure else estimate.coefficients[i],
                len(draws),
                *boot_stats,
            )
        )
    schema = "term string, coef double, replicates int, boot_se double, boot_lower double, boot_upper double"
    return fit.table(rows, schema)


def _resample_cells(design: Design, resamples: int, seed: int) -> DataFrame:
    """Draw Poisson bootstrap counts for each cell, with one `model` ID per resample.

    The cells are partitioned and sorted deterministically, so one generator per partition gives reproducible draws.
    """
    chunk_size = 1 + DRAW_BATCH_SIZE // max(resamples, 1)

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed % 2**64, TaskContext.get().partitionId()])
        for cells in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            replicated = cells.take(np.repeat(np.arange(len(cells)), resamples))
            event_counts = replicated["events"].to_numpy()
            patient_counts = replicated["patients"].to_numpy()
            events = rng.poisson(event_counts)
            model_ids = np.tile(np.arange(resamples, dtype=np.int32), len(cells))
            sampled = {
                "model": model_ids,
                "patients": events + rng.poisson(patient_counts - event_counts),
                "events": events,
            }
            yield pa.record_batch(
                dict(zip(replicated.schema.names, replicated.columns)) | sampled
            )

    return design.cells.mapInArrow(resample_partition, design.cells.schema).filter(
        "patients > 0"
    )
