"""Newton's method for concave log-likelihoods, with derivatives computed in passes over a design's cells.

Each pass evaluates several trial points to reduce the number of passes. Finite-difference probes, one per term,
estimate the derivative of the information matrix. This turns Newton's step into Halley's, giving cubic rather than
quadratic convergence. If a step overshoots, a backtracking line search evaluates several shorter steps in one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Generator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame

from wardline.models.design import Design, PopulationStats

MAX_PASSES = 80
# Step size is measured as the change in the linear predictor across a term's range.
STEP_TOLERANCE = 1e-8
FIRST_STEP_LIMIT = 10.0
# Finite-difference step size. Within this distance, the extrapolated information is accurate to STEP_TOLERANCE.
PROBE_STEP = STEP_TOLERANCE**0.5
# Each probe costs a full likelihood evaluation, so probing is disabled for designs with more coefficients than this.
MAX_PROBED_COEFFICIENTS = 3
# Fractions of a rejected step to evaluate in one backtracking pass.
BACKTRACK_FACTORS = 0.5 ** np.arange(1, 5)
# The likelihood is treated as flat if the information per event falls below this in any direction.
SINGULARITY_TOLERANCE = 1e-12

# Partial aggregates: `totals` concatenates the log-likelihood, score and flattened information matrix for each key.
TOTALS_SCHEMA = "key bigint, totals array<double>"

NO_EVENTS = "there are no events"
NOT_IDENTIFIED = (
    "a term is constant, or terms are collinear, among the patients compared"
)
SEPARATED = "the terms separate the outcomes, so a coefficient grows without bound"


@dataclass(frozen=True)
class Likelihood:
    """The value, gradient and negative Hessian of a log-likelihood at one point."""

    value: float
    score: np.ndarray
    information: np.ndarray

    def is_finite(self) -> bool:
        return all(
            np.isfinite(part).all()
            for part in (self.value, self.score, self.information)
        )


@dataclass(frozen=True)
class Estimate:
    """A maximum-likelihood estimate. If no unique finite estimate was found, `failure` gives the reason."""

    coefficients: np.ndarray | None = None
    covariance: np.ndarray | None = None
    log_likelihood: float | None = None
    start_log_likelihood: float | None = None
    failure: str | None = None


def sum_likelihoods(partial_totals: DataFrame, num_terms: int) -> dict[int, Likelihood]:
    """Sum `TOTALS_SCHEMA` rows into one likelihood per key, ordered by key.

    Each key has at most one row per task. Rows are sorted first to make the floating-point sums deterministic.
    """
    likelihoods = {}
    for key, rows in groupby(sorted(partial_totals.collect()), key=lambda row: row.key):
        value, score, information = np.split(
            np.sum([row.totals for row in rows], axis=0), [1, 1 + num_terms]
        )
        likelihoods[key] = Likelihood(
            value.item(), score, information.reshape(num_terms, num_terms)
        )
    return likelihoods


def is_singular(information: np.ndarray, spread: np.ndarray, events: int) -> bool:
    """Return whether the information matrix is numerically singular after scaling by each term's range."""
    return (
        not spread.all()
        or np.linalg.eigvalsh(information / np.outer(spread, spread))[0]
        < SINGULARITY_TOLERANCE * events
    )


def _invert_information(information: np.ndarray, spread: np.ndarray) -> np.ndarray:
    scale = np.outer(spread, spread)
    return np.linalg.inv(information / scale) / scale


def _estimate_information_change(
    current: Likelihood, probes: Sequence[Likelihood], spread: np.ndarray
) -> np.ndarray | None:
    """Estimate the change in the information matrix over the Newton step by finite differences.

    Return None if the probes are missing or non-finite, or if the change is too large to extrapolate.
    """
    if not probes or not all(probe.is_finite() for probe in probes):
        return None
    covariance = _invert_information(current.information, spread)
    weights = covariance @ current.score * spread / PROBE_STEP
    info_change = sum(
        weight * (probe.information - current.information)
        for weight, probe in zip(weights, probes)
    )
    return (
        info_change
        if np.abs(np.linalg.eigvals(covariance @ info_change)).max() < 1
        else None
    )


def _is_acceptable_step(candidate: Likelihood, current: Likelihood) -> bool:
    return candidate.is_finite() and candidate.value >= current.value - 1e-11 * (
        1 + abs(current.value)
    )


def iterate_newton(
    point: np.ndarray, population: PopulationStats, probing: bool
) -> Generator[np.ndarray, Sequence[Likelihood], Estimate]:
    """Yield each pass's trial points as rows, receive their likelihoods via `send`, and return the estimate."""
    spread = population.spread
    max_step = FIRST_STEP_LIMIT
    if not population.events:
        return Estimate(failure=NO_EVENTS)
    if not spread.all():
        return Estimate(failure=NOT_IDENTIFIED)
    offsets = np.vstack(
        [np.zeros(len(point)), *(np.diag(PROBE_STEP / spread) if probing else ())]
    )
    initial, *probes = yield point + offsets
    current = initial
    while current.is_finite() and not is_singular(
        current.information, spread, population.events
    ):
        info_change = _estimate_information_change(current, probes, spread)
        correction, tolerance = (
            (0, STEP_TOLERANCE) if info_change is None else (info_change, PROBE_STEP)
        )
        step = (
            _invert_information(current.information + correction / 2, spread)
            @ current.score
        )
        step_size = np.abs(step * spread).max()
        if step_size < tolerance:
            covariance = _invert_information(current.information + correction, spread)
            return Estimate(
                point + step,
                covariance,
                current.value + float(current.score @ step) / 2,
                initial.value,
            )
        if step_size > max_step:
            step = step * max_step / step_size
            max_step = 2 * max_step
        candidate, *probes = yield point + step + offsets
        while not _is_acceptable_step(candidate, current):
            steps = BACKTRACK_FACTORS[:, None] * step
            probes = []
            trials = list(zip(steps, (yield point + steps)))
            step, candidate = next(
                (trial for trial in trials if _is_acceptable_step(trial[1], current)),
                trials[-1],
            )
        point, current = point + step, candidate
    return Estimate(failure=NOT_IDENTIFIED if current is initial else SEPARATED)


def maximize(
    design: Design,
    evaluate: Callable[[Design, Mapping[int, np.ndarray]], DataFrame],
    start: np.ndarray | None = None,
) -> list[Estimate]:
    """Fit every model in the design, evaluating all unfinished models together in each pass.

    `evaluate` maps those models' trial points to `TOTALS_SCHEMA` rows, using the keys assigned by `Design.trials`.
    """
    num_terms = len(design.terms)
    num_models = len(design.populations)
    initial_point = np.zeros(num_terms) if start is None else start
    probing = num_models * num_terms <= MAX_PROBED_COEFFICIENTS
    solvers = [
        iterate_newton(initial_point, population, probing)
        for population in design.populations
    ]
    estimates = [
        Estimate(failure=f"the fit has not settled after {MAX_PASSES} passes")
    ] * num_models
    likelihoods_by_model = dict.fromkeys(range(num_models))
    with design.cached():
        for _ in range(MAX_PASSES):
            points = {}
            for model, likelihoods in likelihoods_by_model.items():
                try:
                    points[model] = solvers[model].send(likelihoods)
                except StopIteration as stop:
                    estimates[model] = stop.value
            if not points:
                break
            likelihoods_by_model = {model: [] for model in points}
            for key, likelihood in sum_likelihoods(
                evaluate(design, points), num_terms
            ).items():
                likelihoods_by_model[key % num_models].append(likelihood)
    return estimates
