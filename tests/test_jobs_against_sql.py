"""Test that every job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import Future, ThreadPoolExecutor
from itertools import product

import pytest

from tests.compare import assert_matches_sql
from wardline.catalog import JOBS
from wardline.operators import joins
from wardline.statements import has_statement, build_query

JOBS_WITH_SQL = [name for name in JOBS if has_statement(name)]

FIXED_LAYOUT_JOBS = [
    "baseline_table",
    "medication_by_comorbidity",
    "omt_distribution",
    "score_histogram",
    "score_input_age_summary",
    "comorbidity_rule_sensitivity",
    "omt_rule_sensitivity",
    "followup_audit",
    "life_table",
    "outcome_table",
    "logrank_two_sample",
    "logrank_k_sample",
    "score_concordance",
    "survival_by_centre",
    "scan_clinical_tables",
    "distinct_counts",
    "link_audit",
    "cohort_attrition",
    "dictionary_reports",
]

JOBS_WITH_LOOKUPS = [
    "stays_with_icu",
    "history_with_diagnoses",
    "dictionary_comorbidities",
    "therapy_coverage",
    "link_audit",
    "patient_table",
]

CASES = [
    *product(["small_dir", "awkward_dir"], JOBS_WITH_SQL),
    *product(["empty_dir"], FIXED_LAYOUT_JOBS),
]


def compare(spark, name: str, folder: str) -> None:
    assert_matches_sql(JOBS[name](spark, folder), build_query(name), folder)


@pytest.fixture(scope="module")
def comparisons(spark, request) -> dict[tuple[str, str], Future]:
    """Return a future for each selected case. Cases run concurrently because small jobs leave most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    cases = [(params["tables"], params["name"]) for params in selected_params]
    with ThreadPoolExecutor(4) as pool:
        return {
            (tables, name): pool.submit(
                compare, spark, name, request.getfixturevalue(tables)
            )
            for tables, name in cases
        }


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_job_matches_sql(comparisons, tables, name):
    comparisons[tables, name].result()


@pytest.mark.parametrize("name", JOBS_WITH_LOOKUPS)
def test_job_matches_sql_with_salted_joins(
    spark, awkward_dir, configure, monkeypatch, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "CENSUS_FRACTION", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 15)
    compare(spark, name, awkward_dir)
