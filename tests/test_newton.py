"""Test the Newton solver, checking its estimability detection against an exact integer-arithmetic criterion."""

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from wardline.models import kernels, newton
from wardline.models.design import PopulationStats, value_columns


def has_unique_maximum(time, event, x) -> bool:
    """Return whether the partial likelihood of a three-covariate model has a unique maximum.

    It has none if, along some coefficient direction, every event has the highest linear predictor
    in its risk set (ties included).
    """
    diffs = np.unique(
        np.vstack([x[i] - x[time >= time[i]] for i in np.flatnonzero(event)]), axis=0
    )
    directions = np.cross(diffs[:, None], diffs[None]).reshape(-1, 3)
    return (
        np.linalg.matrix_rank(diffs) == 3
        and not (diffs @ directions[directions.any(axis=1)].T >= 0).all(axis=0).any()
    )


def fit_in_one_batch(
    time, event, x, probing: bool, passes: int = newton.MAX_PASSES
) -> newton.Estimate:
    n_patients = len(time)
    keys = {"model": [0] * n_patients, "stratum": [""] * n_patients, "time_days": time}
    batch = pa.record_batch(
        {
            **keys,
            **dict(zip(value_columns(3), x.T)),
            "patients": [1] * n_patients,
            "events": event,
        }
    )
    population = PopulationStats(
        n_patients, event.sum(), x.mean(axis=0), np.ptp(x, axis=0)
    )
    solver = newton.iterate_newton(np.zeros(3), population, probing)
    likelihoods = None
    try:
        for _ in range(passes + 1):
            points = solver.send(likelihoods)
            trials = kernels.TrialPoints(
                np.tile(population.centre, (len(points), 1)),
                points,
                np.array([len(points)]),
            )
            (sums,) = kernels.day_sums(
                trials.repeat([batch]), trials.centres, trials.coefficients
            )
            totals = np.array(
                kernels.totals_by_model(kernels.compute_event_day_stats(sums, 3))[
                    "totals"
                ].to_pylist()
            )
            likelihoods = [
                newton.Likelihood(row[0], row[1:4], row[4:].reshape(3, 3))
                for row in totals
            ]
    except StopIteration as stop:
        return stop.value
    raise TimeoutError("the solver reached no verdict")


@pytest.mark.parametrize("probing", [False, True])
def test_small_therapy_models_converge_iff_unique_maximum_exists(probing):
    rng, statuses = np.random.default_rng(0), set()
    for n_patients in rng.integers(2, 50, 200):
        time = rng.integers(0, rng.choice([3, 365]), n_patients)
        event = np.append(1, rng.random(n_patients - 1) < 0.3)
        omt = rng.integers(0, 4, n_patients)
        furosemide = (rng.random(n_patients) < 0.3).astype(int)
        x = np.column_stack([omt, furosemide, omt * furosemide])
        estimate = fit_in_one_batch(time, event, x, probing)
        assert (estimate.failure is None) == has_unique_maximum(time, event, x)
        if estimate.failure is None:
            np.testing.assert_allclose(
                brute_force.efron_partial_likelihood(
                    time, event, x, estimate.coefficients
                )[1],
                0,
                atol=1e-9,
            )
        statuses.add(estimate.failure)
    assert statuses == {None, newton.NOT_IDENTIFIED, newton.SEPARATED}


@pytest.mark.parametrize("probing", [False, True])
def test_fit_is_stable_when_hazard_ratios_exceed_float64_range(probing):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 3))
    time = 1 + np.ceil(rng.exponential(20 / np.exp(x @ [1, 0.5, 0]))).astype(int)
    event = np.ones(200, int)
    # An extremely high-risk patient dies first and an extremely low-risk one last, so neither affects the coefficients.
    outliers = np.array([[1_500, 0, 0], [-1_500, 0, 0]])
    all_times = np.append(time, [0, time.max() + 1])
    estimate = fit_in_one_batch(
        all_times, np.append(event, [1, 1]), np.vstack([x, outliers]), probing
    )
    np.testing.assert_allclose(
        estimate.coefficients, brute_force.fit_cox(time, event, x)[0], atol=1e-7
    )


def test_probing_converges_to_same_estimate_in_fewer_passes():
    rng = np.random.default_rng(2)
    omt = rng.integers(0, 4, 2_000)
    furosemide = rng.integers(0, 2, 2_000)
    x = np.column_stack([omt, furosemide, omt * furosemide])
    days = np.ceil(rng.exponential(900 / np.exp(x @ [-0.3, 0.5, 0.1]))).astype(int)
    followup = np.minimum(days, 365), (days < 365).astype(int), x
    with pytest.raises(TimeoutError):
        fit_in_one_batch(*followup, probing=False, passes=3)
    baseline = fit_in_one_batch(*followup, probing=False)
    probed = fit_in_one_batch(*followup, probing=True, passes=3)
    np.testing.assert_allclose(probed.coefficients, baseline.coefficients, atol=1e-11)
    np.testing.assert_allclose(probed.covariance, baseline.covariance, rtol=1e-7)
    assert probed.log_likelihood == pytest.approx(baseline.log_likelihood, rel=1e-13)


def test_step_halving_finds_largest_acceptable_step_in_one_pass():
    def evaluate_likelihoods(points):
        offsets = points[:, 0] - 0.4
        return [
            newton.Likelihood(-(offset**2), np.array([-2 * offset]), np.array([[0.1]]))
            for offset in offsets
        ]

    solver = newton.iterate_newton(
        np.zeros(1), PopulationStats(1, 1, np.zeros(1), np.ones(1)), probing=False
    )
    full_step = solver.send(evaluate_likelihoods(next(solver)))
    halved_steps = solver.send(evaluate_likelihoods(full_step))
    assert [*full_step[:, 0], *halved_steps[:, 0]] == pytest.approx([8, 4, 2, 1, 0.5])
    assert solver.send(evaluate_likelihoods(halved_steps))[0, 0] == pytest.approx(
        0.5 - 2
    )
