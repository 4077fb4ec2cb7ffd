"""Brute-force, patient-level reference implementations of the statistics, used to validate the Spark jobs."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

TimeVaryingCovariates = Callable[[int], np.ndarray]


def efron_partial_likelihood(
    time, event, covariates: np.ndarray | TimeVaryingCovariates, beta, strata=None
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the partial log-likelihood, score and information matrix. Covariates may be a function of the day."""
    strata = np.zeros(len(time)) if strata is None else strata
    log_likelihood = 0.0
    score = np.zeros(len(beta))
    information = np.zeros((len(beta), len(beta)))
    for stratum, day in set(zip(strata[event == 1], time[event == 1])):
        at_risk = (strata == stratum) & (time >= day)
        x = (covariates(day) if callable(covariates) else covariates)[at_risk]
        is_event = ((time == day) & (event == 1))[at_risk]
        log_likelihood += (x[is_event] @ beta).sum()
        score += x[is_event].sum(axis=0)
        for tie_index in range(is_event.sum()):
            risk = np.exp(x @ beta) * (1 - is_event * tie_index / is_event.sum())
            mean = risk @ x / risk.sum()
            log_likelihood -= math.log(risk.sum())
            score -= mean
            information += ((x - mean).T * risk) @ (x - mean) / risk.sum()
    return log_likelihood, score, information


def fit_cox(
    time, event, covariates: np.ndarray | TimeVaryingCovariates, strata=None
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a Cox model by Newton-Raphson and return its coefficients and standard errors."""
    beta = np.zeros((covariates(0) if callable(covariates) else covariates).shape[1])
    for _ in range(30):
        _, score, information = efron_partial_likelihood(
            time, event, covariates, beta, strata
        )
        step = np.linalg.solve(information, score)
        beta += step
        if abs(step).max() < 1e-10:
            return beta, np.sqrt(np.diag(np.linalg.inv(information)))
    raise AssertionError("the brute-force fit did not converge")


def wald_summary(coef: float, se: float) -> tuple[float, ...]:
    """Return the coefficient, standard error, hazard ratio, 95% confidence bounds, z-score and p-value."""
    ci_bounds = math.exp(coef - 1.959964 * se), math.exp(coef + 1.959964 * se)
    return (
        coef,
        se,
        math.exp(coef),
        *ci_bounds,
        coef / se,
        math.erfc(abs(coef / se) / math.sqrt(2)),
    )


def logrank_statistic(time, event, group) -> float:
    """Compute the log-rank statistic across all groups, using the full covariance matrix."""
    membership = group[:, None] == np.unique(group)
    excess_events = event @ membership.astype(float)
    covariance = np.zeros((membership.shape[1],) * 2)
    for day in set(time[event == 1]):
        n = (time >= day).sum()
        d = event[time == day].sum()
        proportions = membership[time >= day].mean(axis=0)
        excess_events -= d * proportions
        covariance += (
            d
            * (n - d)
            / max(n - 1, 1)
            * (np.diag(proportions) - np.outer(proportions, proportions))
        )
    return (
        excess_events
        @ np.linalg.pinv(covariance, 1e-11, hermitian=True)
        @ excess_events
    )


def count_concordance_pairs(time, event, risk) -> tuple[int, int, int]:
    """Count the concordant, discordant and tied pairs."""
    counts = np.zeros(3, dtype=int)
    for i in np.flatnonzero(event == 1):
        comparable_risks = risk[(time > time[i]) | ((time == time[i]) & (event == 0))]
        counts += (
            (risk[i] > comparable_risks).sum(),
            (risk[i] < comparable_risks).sum(),
            (risk[i] == comparable_risks).sum(),
        )
    return tuple(counts.tolist())


def logistic_probabilities(outcome, covariates) -> np.ndarray:
    """Return the fitted probabilities of a logistic regression with an intercept."""
    x = np.column_stack([np.ones(len(covariates)), covariates])
    beta = np.zeros(x.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve((x.T * p * (1 - p)) @ x, x.T @ (outcome - p))
    return p


def auc(outcome, risk) -> float:
    """Compute the area under the ROC curve by comparing all positive-negative pairs."""
    return (np.sign(risk[outcome == 1][:, None] - risk[outcome == 0]).mean() + 1) / 2
