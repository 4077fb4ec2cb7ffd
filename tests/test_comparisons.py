"""Test factor, matched-pair and centre comparisons against brute-force references. All patient data is synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql_to_pandas
from tests.sample_data import ten_patients, write_tables
from wardline.operators.matching import match_controls
from wardline.plans import comparisons
from wardline.sources.results import read_table
from wardline.statements import build_query

PATIENT_SCHEMA = "patient_id string, exposed boolean, site int, age int"


def maximum_matching_size(eligible_controls: dict[str, list[str]]) -> int:
    """Return the size of a maximum bipartite matching, computed with augmenting paths."""
    patient_by_control = {}

    def try_augment(patient: str, visited: set) -> bool:
        for control in eligible_controls[patient]:
            if control not in visited:
                visited.add(control)
                if control not in patient_by_control or try_augment(
                    patient_by_control[control], visited
                ):
                    patient_by_control[control] = patient
                    return True
        return False

    return sum(try_augment(patient, set()) for patient in eligible_controls)


def assert_maximum_matching(
    control_by_patient: dict[str, str | None], eligible_controls: dict[str, list[str]]
) -> None:
    pairs = {
        patient: control for patient, control in control_by_patient.items() if control
    }
    assert control_by_patient.keys() == eligible_controls.keys()
    assert all(
        control in eligible_controls[patient] for patient, control in pairs.items()
    )
    assert (
        len(pairs)
        == len(set(pairs.values()))
        == maximum_matching_size(eligible_controls)
    )


def collect_matched_controls(frame, rows, max_age_gap: int) -> list:
    return match_controls(
        frame(rows, PATIENT_SCHEMA), col("exposed"), ["site"], "age", max_age_gap
    ).collect()


@pytest.mark.parametrize("gap", [0, 2])
def test_match_controls_finds_maximum_matching(frame, gap):
    rng = random.Random(gap)
    sites = [site for site in range(11) for _ in range(45)]
    rows = [
        (f"P{i}", rng.random() < site / 10, site, rng.randint(-3, 18))
        for i, site in enumerate(sites)
    ]
    eligible_controls = {
        patient_id: [
            other[0]
            for other in rows
            if not other[1] and other[2] == site and abs(other[3] - age) <= gap
        ]
        for patient_id, exposed, site, age in rows
        if exposed
    }
    pairs = collect_matched_controls(frame, rows, gap)
    assert_maximum_matching(
        {row.patient_id: row.control and row.control.patient_id for row in pairs},
        eligible_controls,
    )
    assert_rows_equal(collect_matched_controls(frame, rows[::-1], gap), pairs)


def test_matches_exact_age_when_enough_controls_exist(frame):
    rows = [(f"P{age}-{i}", i == 0, 1, age) for age in range(60, 70) for i in range(4)]
    assert all(
        row.control.age == row.age for row in collect_matched_controls(frame, rows, 2)
    )


def test_study_matched_pairs(spark, medium_dir, tmp_path):
    sql = f"FROM ({build_query('complete_cases')}) JOIN (SELECT patient_id, centre FROM ({build_query('patient_table')}))"
    patients = run_sql_to_pandas(f"{sql} USING (patient_id)", medium_dir).set_index(
        "patient_id"
    )
    eligible_controls = {
        patient_id: list(
            stratum.index[
                (stratum.icu_stay_flag == 0)
                & ((stratum.age_at_admission - age).abs() <= 2)
            ]
        )
        for _, stratum in patients.groupby(list(comparisons.EXACT_MATCH_COLUMNS))
        for patient_id, age in stratum.age_at_admission[
            stratum.icu_stay_flag == 1
        ].items()
    }
    rows = comparisons.study_matched_pairs(
        spark, medium_dir, output_dir=str(tmp_path)
    ).collect()
    assert_maximum_matching(
        {row.patient_id: row.control_id for row in rows}, eligible_controls
    )
    pairs = [row for row in rows if row.control_id]
    assert all(
        row[5:7] == tuple(patients.loc[row.control_id, ["time_days", "event"]])
        for row in pairs
    )
    assert all(
        row.centre_pairs == Counter(pair.centre for pair in pairs)[row.centre]
        for row in rows
    )

    table_names = ("balance", "curves")
    balance, curves = (
        read_table(spark, f"{tmp_path}/study_matched_pairs_tables/{name}")
        for name in table_names
    )
    id_columns = ("control_id", "patient_id")
    mean_ages = [
        patients.age_at_admission[[pair[column] for pair in pairs]].mean()
        for column in id_columns
    ]
    assert_rows_equal(
        balance.where("matching = 'after'").select(
            "icu_stay_flag", "mean_age_at_admission"
        ),
        enumerate(mean_ages),
    )
    assert_rows_equal(
        curves.where("time_days = 0").select("at_risk"), [(len(pairs),)] * 2
    )


def test_study_by_factor_compares_all_factor_levels(spark, awkward_dir, tmp_path):
    patients = run_sql_to_pandas(build_query("one_year_outcomes"), awkward_dir)
    result = comparisons.study_by_factor(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).toPandas()
    assert set(result.variable) == {"gender", "centre", "age_at_admission"}
    for variable, rows in result.groupby("variable"):
        non_null = patients.dropna(subset=variable)
        levels = non_null[variable].convert_dtypes().astype(str).to_numpy()
        assert dict(
            rows[rows.time_days == 0][["level_value", "at_risk"]].to_numpy()
        ) == Counter(levels)
        statistic = brute_force.logrank_statistic(
            non_null.time_days.to_numpy(), non_null.event.to_numpy(), levels
        )
        (logrank_result,) = (
            rows[["missing_patients", "logrank_dof", "logrank_statistic"]]
            .drop_duplicates()
            .to_numpy()
        )
        assert logrank_result == pytest.approx(
            [len(patients) - len(non_null), len(set(levels)) - 1, statistic]
        )
    suspect_followup = read_table(
        spark, f"{tmp_path}/study_by_factor_tables/suspect_followup"
    )
    assert_matches_sql(suspect_followup, build_query("suspect_followup"), awkward_dir)


def test_centre_mortality_ratio_adjusts_for_case_mix(spark, medium_dir):
    centres = run_sql_to_pandas(build_query("index_hospitalization"), medium_dir)[
        ["patient_id", "centre"]
    ]
    patients = run_sql_to_pandas(build_query("complete_cases"), medium_dir).merge(
        centres
    )
    case_mix = patients[list(comparisons.CASE_MIX)].to_numpy(float)
    patients["risk"] = brute_force.logistic_probabilities(
        patients.event.to_numpy(), case_mix
    )
    expected = []
    for centre, group in patients.groupby("centre"):
        observed_deaths = int(group.event.sum())
        expected_deaths = group.risk.sum()
        ratio = observed_deaths / expected_deaths
        margin = (
            1.959964 * np.sqrt((group.risk * (1 - group.risk)).sum()) / expected_deaths
        )
        is_outlier = bool(abs(ratio - 1) > margin)
        expected.append(
            (
                centre,
                len(group),
                observed_deaths,
                expected_deaths,
                ratio,
                max(1 - margin, 0.0),
                1 + margin,
                is_outlier,
            )
        )
    assert_rows_equal(comparisons.centre_mortality_ratio(spark, medium_dir), expected)


def test_centre_counts_are_returned_when_model_cannot_be_fitted(
    spark, tmp_path, caplog
):
    no_icu_dir = write_tables(tmp_path, ten_patients() | {"unit_mapping": []})
    counts = {"angers": (3, 2), "brest": (3, 1), "nantes": (2, 0), "tours": (2, 1)}
    expected = [
        (centre, *centre_counts, *[None] * 5)
        for centre, centre_counts in counts.items()
    ]
    assert_rows_equal(comparisons.centre_mortality_ratio(spark, no_icu_dir), expected)
    assert "cannot be estimated" in caplog.text


@pytest.mark.parametrize(
    "job",
    [
        comparisons.study_by_factor,
        comparisons.study_matched_pairs,
        comparisons.centre_mortality_ratio,
    ],
)
def test_empty_cohort_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
