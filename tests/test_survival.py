"""Validate survival curves and statistical tests against textbook values and brute-force implementations."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from tests import brute_force
from tests.compare import assert_rows_equal
from tests.remission import REMISSION, REMISSION_SCHEMA
from wardline.survival import contingency, curves, logrank
from wardline.survival.concordance import concordance


@pytest.fixture(scope="module")
def events_of(frame):
    return lambda rows: curves.build_event_table(frame(rows, REMISSION_SCHEMA), ["arm"])


def test_kaplan_meier_curves_match_textbook_values(events_of):
    rows = curves.curve_with_interval(events_of(REMISSION), ["arm"]).collect()
    curve = {(row.arm, row.time_days): row for row in rows}
    treated = [curve[0, week] for week in (0, 6, 7, 10, 13, 16, 22, 23)]
    assert [row.at_risk for row in treated] == [21, 21, 17, 15, 12, 11, 7, 6]
    expected = [1, 0.857143, 0.806723, 0.752941, 0.690196, 0.627451, 0.537815, 0.448179]
    assert [row.survival for row in treated] == pytest.approx(expected, abs=1e-6)
    assert curve[0, 6][-2:] == pytest.approx((0.619718, 0.951552), abs=1e-6)
    assert curve[0, 23][-2:] == pytest.approx((0.188052, 0.680143), abs=1e-6)
    assert curve[0, 0][-3:] == (1, 1, 1)
    assert curve[1, 23][-3:] == (0, 0, 0)


def test_all_logrank_variants_match_textbook_values(events_of):
    events = events_of(REMISSION)
    results = [
        logrank.two_sample_test(events, col("arm") == 1),
        logrank.two_sample_test(events, col("arm") == 0),
        logrank.multi_group_test(events, "arm"),
        logrank.pairwise_tests(events, "arm"),
        logrank.one_vs_rest_tests(events, curves.pool_events(events), "arm"),
    ]
    for result in results:
        assert result.select("statistic", "p_value").first() == pytest.approx(
            (16.792941, 4.168809e-05), rel=1e-6
        )


@pytest.mark.parametrize(
    ("correction", "statistic"), [(True, 14.116667), (False, 16.8)]
)
def test_chi_square_includes_empty_cell_and_matches_textbook_values(
    events_of, correction, statistic
):
    cells = contingency.build_contingency_table(events_of(REMISSION), "arm")
    result = contingency.independence_test(cells, "arm", "event", correction).drop(
        "p_value"
    )
    expected_cells = [
        (0, 0, 12, 6.0),
        (0, 1, 9, 15.0),
        (1, 0, 0, 6.0),
        (1, 1, 21, 15.0),
    ]
    assert_rows_equal(
        result, [(*cell, statistic, 1) for cell in expected_cells], tolerance=1e-6
    )


def test_chi_square_skips_continuity_correction_for_three_groups(frame):
    cells = frame(
        [(0, 0, 10), (0, 1, 0), (1, 0, 5), (1, 1, 5), (2, 0, 0), (2, 1, 10)],
        "a int, b int, observed bigint",
    )
    result = contingency.independence_test(cells, "a", "b").first()
    assert (result.statistic, result.dof, result.p_value) == pytest.approx(
        (20, 2, np.exp(-10))
    )


def test_single_patient_yields_p_value_of_one(events_of):
    events = events_of([(1, 5, 1)])
    assert_rows_equal(
        logrank.two_sample_test(events, col("arm") == 1), [(1, 1.0, 0.0, 0.0, 1.0)]
    )
    assert_rows_equal(logrank.multi_group_test(events, "arm"), [(1, 0, 0.0, 1.0)])
    assert_rows_equal(logrank.pairwise_tests(events, "arm"), [])
    cells = contingency.build_contingency_table(events, "arm")
    assert_rows_equal(
        contingency.independence_test(cells, "arm", "event"),
        [(1, 1, 1, 1.0, 0.0, 0, 1.0)],
    )


def test_empty_cohort_yields_p_value_of_one(events_of):
    assert_rows_equal(
        logrank.multi_group_test(events_of([]), "arm"), [(0, 0, 0.0, 1.0)]
    )
    assert_rows_equal(logrank.pairwise_tests(events_of([]), "arm"), [])


@pytest.mark.parametrize("days", [12, 365])
def test_logrank_with_200_groups_matches_full_covariance_result(
    events_of, configure, monkeypatch, days
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(logrank, "GROUPS_AT_A_TIME", 7)
    rng = np.random.default_rng(days)
    arm = np.arange(900) % 200
    time = rng.integers(0, days, 900)
    event = rng.integers(0, 2, 900)
    result = logrank.multi_group_test(
        events_of([*zip(arm, time, event), (None, 3, 1)]), "arm"
    ).first()
    assert result[:3] == (
        900,
        199,
        pytest.approx(brute_force.logrank_statistic(time, event, arm)),
    )


def test_logrank_sums_strata_and_applies_bonferroni_correction(frame, events_of):
    sites = frame(REMISSION, REMISSION_SCHEMA).selectExpr(
        "*", "explode(array(0, 1)) AS site"
    )
    events = curves.build_event_table(
        sites.withColumn("time_days", expr("time_days + 9 * site")), ["site", "arm"]
    )
    result = logrank.two_sample_test(events, col("arm") == 1, ["site"]).first()
    assert (result.strata, result.statistic) == (2, pytest.approx(2 * 16.792941))
    contrast = (
        logrank.pairwise_tests(events_of([*REMISSION, (2, 1, 0)]), "arm")
        .filter("high = 1")
        .first()
    )
    assert contrast.adjusted_p == pytest.approx(3 * 4.168809e-05)


def test_group_censored_before_first_event_only_adds_degree_of_freedom(events_of):
    result = logrank.multi_group_test(events_of([*REMISSION, (2, 0, 0)]), "arm").first()
    assert (result.dof, result.statistic) == pytest.approx((2, 16.792941))


def test_subgroup_covering_entire_cohort_has_zero_variance(events_of):
    pooled = curves.pool_events(events_of(REMISSION))
    result = logrank.one_vs_rest_tests(
        pooled.withColumn("code", lit("all")), pooled, "code"
    ).first()
    assert (result.variance, result.statistic, result.p_value) == (0, 0, 1)


def test_tied_p_values_share_a_q_value(frame):
    p_values = frame(
        zip("abcde", [0.01, 0.04, 0.04, 0.03, 1.0]), "name string, p_value double"
    )
    adjusted = logrank.with_false_discovery_rate(p_values).select("name", "q_value")
    assert_rows_equal(adjusted, zip("abcde", [0.05, 0.05, 0.05, 0.05, 1.0]))


def test_numbers_at_risk_at_start_and_end_of_day(events_of):
    treated = events_of(REMISSION).filter("arm = 0")
    assert_rows_equal(curves.numbers_at_risk(treated, [], [6]), [(6, 17, 3, 1)])
    assert_rows_equal(
        curves.numbers_at_risk(treated, [], [6], end_of_day=False), [(6, 21, 0, 0)]
    )


def test_life_table_intervals_are_right_closed(events_of):
    events = events_of([(0, 0, 1), (0, 30, 1), (0, 31, 0), (0, 365, 1), (0, 900, 1)])
    months = curves.monthly_life_table(events).filter("removed > 0")
    assert_rows_equal(months, [(1, 5, 2, 0, 2), (2, 3, 0, 1, 1), (12, 2, 1, 1, 2)])


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.integers(0, 20), min_size=1, max_size=40))
def test_kaplan_meier_equals_empirical_survival_without_censoring(events_of, days):
    curve = curves.kaplan_meier(events_of([(0, day, 1) for day in days])).select(
        "time_days", "survival"
    )
    assert_rows_equal(
        curve,
        [
            (day, sum(event_day > day for event_day in days) / len(days))
            for day in set(days)
        ],
    )


@pytest.mark.parametrize("merge_small_tasks", ["true", "false"])
@pytest.mark.parametrize("distinct_risks", [1, 2, 5, 10_000])
def test_concordance_pair_counts_match_brute_force(
    frame, configure, distinct_risks, merge_small_tasks
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", merge_small_tasks)
    rng = np.random.default_rng(distinct_risks)
    time = rng.integers(0, 15, 400)
    event = rng.integers(0, 2, 400)
    risk = rng.integers(0, distinct_risks, 400) / 7 - 3
    patients = frame(zip(time, event, risk), "time_days int, event int, risk double")
    pair_counts = concordance(curves.build_event_table(patients, ["risk"]), "risk")
    assert_rows_equal(
        pair_counts, [(400, *brute_force.count_concordance_pairs(time, event, risk))]
    )
