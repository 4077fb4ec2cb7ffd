"""NumPy kernels that run on each partition of a design's cells.

A model with p terms needs about p * p sums per pass. As Spark SQL columns, these take longer to plan
and compile than to compute, so tasks process the cells as Arrow batches instead.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel for the maximum linear predictor of an empty group.
_EMPTY_LOG_RISK = -1e300
# At this log risk ratio, the ratio is effectively infinite in every sum except the sum of logs.
_MAX_LOG_RISK_RATIO = 100.0
# Beyond this many terms, sums over tied deaths use the Euler-Maclaurin formula, accurate to 11 decimal places.
_DIRECT_TERMS = 32
# Limits a task's arrays to a few megabytes, regardless of the number of model terms.
_MOMENT_BATCH_SIZE = 200_000


class EventDayStats(NamedTuple):
    """Partial log-likelihood contributions per model, stratum and event day, in descending day order.

    `hazard` is the Breslow baseline hazard, evaluated at the term means.
    """

    model: np.ndarray
    day: np.ndarray
    hazard: np.ndarray
    value: np.ndarray
    score: np.ndarray
    information: np.ndarray


class TrialPoints(NamedTuple):
    """Coefficient vectors to evaluate in one pass. With m models, a model's trial t has the key model + t * m.

    `centres` and `coefficients` have one row per key, and `counts` holds the number of trials per model.
    """

    centres: np.ndarray
    coefficients: np.ndarray
    counts: np.ndarray

    def repeat(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each cell once per trial of its model, replacing `model` with the trial key."""
        for cells in batches:
            model_ids = cells["model"].to_numpy()
            column_index = cells.schema.get_field_index("model")
            for trial in range(self.counts[model_ids].max(initial=0)):
                trial_cells = cells.set_column(
                    column_index,
                    "model",
                    pa.array(model_ids + trial * len(self.counts)),
                )
                yield trial_cells.filter(self.counts[model_ids] > trial)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _unpack_cells(
    cells: pa.RecordBatch, centres: np.ndarray, coefficients: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the cells' centred terms, linear predictors, event counts and non-event counts."""
    model_ids = cells["model"].to_numpy()
    events = cells["events"].to_numpy()
    terms = (
        np.column_stack([cells[f"x{i}"].to_numpy() for i in range(centres.shape[1])])
        - centres[model_ids]
    )
    return (
        terms,
        (terms * coefficients[model_ids]).sum(axis=1),
        events,
        cells["patients"].to_numpy() - events,
    )


def logistic_totals(
    cells: pa.RecordBatch, centres: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return the logistic log-likelihood, score and information matrix as one flat array."""
    terms, predictor, events, non_events = _unpack_cells(cells, centres, coefficients)
    log_p = -np.logaddexp(0, -predictor)
    log_q = -np.logaddexp(0, predictor)
    score = terms.T @ (events * np.exp(log_q) - non_events * np.exp(log_p))
    information = (terms.T * (events + non_events) * np.exp(log_p + log_q)) @ terms
    return np.concatenate(
        [[events @ log_p + non_events @ log_q], score, information.ravel()]
    )


def _group_indices(group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort rows by ascending group ID, and each group's start offset in that order."""
    order = np.argsort(group_ids, kind="stable")
    return order, np.flatnonzero(np.diff(group_ids[order], prepend=group_ids.min() - 1))


def _reduce_risk_sums(risk_sums: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Aggregate risk sums over the contiguous groups of rows that begin at `starts`.

    Each row holds the maximum linear predictor of a set of patients, followed by their sums of risk * u * u',
    with risks scaled relative to that maximum. As in log-sum-exp, this avoids overflow and significant underflow.
    """
    max_predictor = np.maximum.reduceat(risk_sums[:, 0], starts)
    scale = np.exp(
        risk_sums[:, 0]
        - np.repeat(max_predictor, np.diff(starts, append=len(risk_sums)))
    )
    return np.column_stack(
        [max_predictor, np.add.reduceat(risk_sums[:, 1:] * scale[:, None], starts)]
    )


def _add_risk_sums(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _reduce_risk_sums(
        np.hstack([left, right]).reshape(-1, left.shape[1]),
        np.arange(0, 2 * len(left), 2),
    )


def _split_sums(sums: np.ndarray, num_terms: int) -> list[np.ndarray]:
    """Split `sums` into unweighted sums over deaths, risk sums over deaths and risk sums over censored patients."""
    return [sums[:, : num_terms + 2], *np.split(sums[:, num_terms + 2 :], 2, axis=1)]


def _stratum_ids(batch: pa.RecordBatch) -> np.ndarray:
    """Encode each row's (model, stratum) pair as an integer ID."""
    stratum = batch["stratum"].dictionary_encode()
    return (
        batch["model"].to_numpy().astype(np.int64) * len(stratum.dictionary)
        + stratum.indices.to_numpy()
    )


def _sum_by_day(
    batch: pa.RecordBatch, sums: np.ndarray, num_terms: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Group by model, stratum and day, and return the keys and their totals, latest day first within each stratum."""
    day = batch["time_days"].to_numpy()
    order, starts = _group_indices(_stratum_ids(batch) * (np.ptp(day) + 1) - day)
    unweighted, dead, censored = _split_sums(sums[order], num_terms)
    totals = np.hstack(
        [
            np.add.reduceat(unweighted, starts),
            _reduce_risk_sums(dead, starts),
            _reduce_risk_sums(censored, starts),
        ]
    )
    return batch.select(["model", "stratum", "time_days"]).take(order[starts]), totals


def _cell_sums(
    cells: pa.RecordBatch, centres: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    terms, predictor, deaths, censored = _unpack_cells(cells, centres, coefficients)
    u = np.column_stack([np.ones(len(terms)), terms])
    moments = np.einsum("ni,nj->nij", u, u).reshape(len(u), -1)
    risk_sums = [
        (np.where(count > 0, predictor, _EMPTY_LOG_RISK), count[:, None] * moments)
        for count in (deaths, censored)
    ]
    return np.column_stack(
        [
            deaths[:, None] * np.column_stack([predictor, u]),
            *risk_sums[0],
            *risk_sums[1],
        ]
    )


def day_sums(
    batches: Iterable[pa.RecordBatch], centres: np.ndarray, coefficients: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's cells into one row of `sums` per model, stratum and day.

    With u = (1, terms), `sums` holds the linear predictor and u summed over deaths, followed by the risk sums
    over deaths and over censored patients.
    """
    num_terms = centres.shape[1]
    chunk_size = 1 + _MOMENT_BATCH_SIZE // (num_terms + 1) ** 2
    chunks = (
        batch.slice(start, chunk_size)
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    )
    with np.errstate(over="ignore", invalid="ignore"):
        if partials := [
            _sum_by_day(cells, _cell_sums(cells, centres, coefficients), num_terms)
            for cells in chunks
        ]:
            keys, sums = zip(*partials)
            day_keys, partition_sums = _sum_by_day(
                pa.concat_batches(keys), np.vstack(sums), num_terms
            )
            yield day_keys.append_column("sums", to_list_array(partition_sums))


def tie_sums(
    c: np.ndarray, deaths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the sums of c/(c+k), its square and ln(c+k) over k = 1..deaths in constant time."""
    k = np.arange(1, _DIRECT_TERMS + 1)
    mask = k <= deaths[:, None]
    ratio = mask * c[:, None] / (c[:, None] + k)
    ratio_sum = ratio.sum(axis=1)
    square_sum = (ratio**2).sum(axis=1)
    log_sum = (mask * np.log(c[:, None] + k)).sum(axis=1)

    # Euler-Maclaurin tail: an integral over (a, b), corrected by the first and third derivatives at the endpoints.
    tail_count = np.maximum(deaths - _DIRECT_TERMS, 0)
    a = c + (deaths - tail_count) + 0.5
    b = c + deaths + 0.5
    endpoint_diffs = {power: b**-power - a**-power for power in range(1, 6)}
    log_ratio = np.log1p(tail_count / a)
    ratio_sum += c * (log_ratio + endpoint_diffs[2] / 24 - endpoint_diffs[4] * 7 / 960)
    square_sum += tail_count * (c / a) * (c / b) + c * (
        c * (endpoint_diffs[3] / 12 - endpoint_diffs[5] * 7 / 240)
    )
    log_sum += (
        tail_count * (np.log(b) - 1)
        + a * log_ratio
        - endpoint_diffs[1] / 24
        + endpoint_diffs[3] * 7 / 2880
    )
    return ratio_sum, square_sum, log_sum


def _risk_weighted_moments(
    risk_sums: np.ndarray, num_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the log total risk and the risk-weighted mean and covariance of the terms."""
    total = risk_sums[:, 1]
    moments = (risk_sums[:, 1:] / np.where(total == 0, 1, total)[:, None]).reshape(
        -1, num_terms + 1, num_terms + 1
    )
    mean = moments[:, 0, 1:]
    return (
        risk_sums[:, 0] + np.log(total),
        mean,
        moments[:, 1:, 1:] - mean[:, :, None] * mean[:, None, :],
    )


def _survivor_risk_sums(
    strata: np.ndarray, dead: np.ndarray, censored: np.ndarray
) -> np.ndarray:
    """Return risk sums over each day's survivors: patients in the stratum who are censored that day or exit later.

    Each day first adds the next day's deaths. A prefix scan then accumulates later days, doubling its stride each step.
    """
    survivors = censored.copy()
    for source, stride in [
        (dead, 1),
        *((survivors, 1 << step) for step in range(len(strata).bit_length())),
    ]:
        if len(indices := np.flatnonzero(strata[stride:] == strata[:-stride]) + stride):
            survivors[indices] = _add_risk_sums(
                survivors[indices], source[indices - stride]
            )
    return survivors


def compute_event_day_stats(batch: pa.RecordBatch, num_terms: int) -> EventDayStats:
    """Compute each event day's Cox partial log-likelihood contribution, using Efron's method for ties (Efron 1977).

    `batch` must contain all `day_sums` rows for each of its strata.

    On a day with d deaths, the method uses d risk sets: the day's survivors at full weight, and its deaths
    at weight k/d for k = 1..d. If c is the survivors' total risk divided by the mean risk of those who died,
    survivors make up c/(c+k) of the k-th set. Each set is therefore a mixture of the same two groups.
    """
    with np.errstate(all="ignore"):
        day_keys, sums = _sum_by_day(batch, _to_matrix(batch["sums"]), num_terms)
        unweighted, dead, censored = _split_sums(sums, num_terms)
        survivors = _survivor_risk_sums(_stratum_ids(day_keys), dead, censored)
        has_event = unweighted[:, 1] > 0
        predictor_sum = unweighted[has_event, 0]
        deaths = unweighted[has_event, 1]
        term_sums = unweighted[has_event, 2:]
        survivor_log_risk, survivor_mean, survivor_covariance = _risk_weighted_moments(
            survivors[has_event], num_terms
        )
        dead_log_risk, dead_mean, dead_covariance = _risk_weighted_moments(
            dead[has_event], num_terms
        )
        log_scale = np.maximum(
            dead_log_risk, survivor_log_risk - _MAX_LOG_RISK_RATIO
        ) - np.log(deaths)
        ratio_sum, square_sum, log_sum = tie_sums(
            np.exp(survivor_log_risk - log_scale), deaths
        )
        mean_diff = dead_mean - survivor_mean
        return EventDayStats(
            model=day_keys["model"].to_numpy()[has_event],
            day=day_keys["time_days"].to_numpy()[has_event],
            hazard=deaths * np.exp(-np.logaddexp(survivor_log_risk, dead_log_risk)),
            value=predictor_sum - deaths * log_scale - log_sum,
            score=term_sums
            - deaths[:, None] * dead_mean
            + ratio_sum[:, None] * mean_diff,
            information=ratio_sum[:, None, None] * survivor_covariance
            + (deaths - ratio_sum)[:, None, None] * dead_covariance
            + (ratio_sum - square_sum)[:, None, None]
            * mean_diff[:, :, None]
            * mean_diff[:, None, :],
        )


def _likelihood_contributions(days: EventDayStats) -> np.ndarray:
    return np.column_stack(
        [days.value, days.score, days.information.reshape(len(days.day), -1)]
    )


def totals_by_model(days: EventDayStats) -> dict:
    """Sum the log-likelihood, score and information into one flat `totals` array per model, with its ID as `key`."""
    order, starts = _group_indices(days.model)
    totals = np.add.reduceat(_likelihood_contributions(days)[order], starts)
    return {
        "key": days.model[order[starts]].astype(np.int64),
        "totals": to_list_array(totals),
    }


def totals_by_power_of_day(days: EventDayStats) -> dict:
    """Sum the likelihood contributions weighted by `day ** key`, for keys 0, 1 and 2."""
    powers = np.arange(3)
    return {
        "key": powers,
        "totals": to_list_array(
            days.day.astype(float) ** powers[:, None] @ _likelihood_contributions(days)
        ),
    }
