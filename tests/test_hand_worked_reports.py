"""Test reports on the synthetic ten-patient dataset against manually derived rows and schemas."""

import json
import math

import pytest
from pyspark.sql.types import StructType

from tests.compare import assert_rows_equal
from wardline.catalog import JOBS

RULES = "fixed_horizon", "last_seen_horizon", "open_ended"


def expected_mortality_rows(
    rule: str, counts: dict[int, tuple[int, int]]
) -> list[tuple]:
    counts_by_score = dict.fromkeys(range(5), (0, 0)) | counts
    return [
        (rule, score, size, deaths, 100 * deaths / size if size else None)
        for score, (size, deaths) in counts_by_score.items()
    ]


def expected_distribution_rows(population: str, counts: list[int]) -> list[tuple]:
    size = sum(counts)
    return [
        (population, score, n, 100 * n / size, size, 10, 10.0 * size)
        for score, n in enumerate(counts)
    ]


def expected_logrank_result(
    observed: int, at_risk_fractions: list[float]
) -> tuple[float, float]:
    statistic = (observed - sum(at_risk_fractions)) ** 2 / sum(
        p * (1 - p) for p in at_risk_fractions
    )
    return statistic, math.erfc(math.sqrt(statistic / 2))


EXPECTED = {
    "outcome_table": (
        "stratum string, events long, censored long, patients long, mortality_pct double",
        [("ICU", 1, 1, 2, 50.0), ("Non-ICU", 3, 5, 8, 37.5), ("Total", 4, 6, 10, 40.0)],
    ),
    "crosstab_margins": (
        "level string, alive long, dead long, total long",
        [("0", 4, 1, 5), ("1", 2, 3, 5), ("Total", 6, 4, 10)],
    ),
    "followup_audit": (
        "followup_rule string, n_before long, n_missing long, n_negative long,"
        " n_zero long, n_after long, n_removed long",
        [(rule, 10, 0, 0, 0, 10, 0) for rule in RULES],
    ),
    "followup_rule_comparison": (
        "followup_rule string, cv_history int, patients long, events long, person_days long,"
        " survival_30 double, survival_90 double, survival_365 double, median_days int",
        [
            ("fixed_horizon", 0, 5, 1, 1504, 1.0, 0.8, 0.8, None),
            ("fixed_horizon", 1, 5, 3, 1039, 0.8, 0.6, 0.4, 209),
            ("last_seen_horizon", 0, 5, 1, 1035, 1.0, 0.75, 0.75, None),
            ("last_seen_horizon", 1, 5, 3, 1036, 0.8, 0.6, 0.4, 208),
            ("open_ended", 0, 5, 1, 2965, 1.0, 0.75, 0.75, None),
            ("open_ended", 1, 5, 4, 2277, 0.8, 0.6, 0.4, 208),
        ],
    ),
    # Both ICU patients are in the same centre, which has no non-ICU patients to compare against.
    "logrank_stratified": (
        "strata long, observed long, expected double, variance double, statistic double, p_value double",
        [(4, 1, 1.0, 0.0, 0.0, 1.0)],
    ),
    "logrank_pairwise_omt": (
        "omt_low int, omt_high int, patients long, statistic double, p_value double, adjusted_p double",
        [
            (0, 1, 8, *expected_logrank_result(0, [1 / 8, 1 / 7, 1 / 6]), 1.0),
            (0, 2, 9, *expected_logrank_result(1, [2 / 9, 2 / 8, 2 / 7, 1 / 6]), 1.0),
            (1, 2, 3, *expected_logrank_result(1, [2 / 3]), 1.0),
        ],
    ),
    "charlson_age_adjusted": (
        "patient_id string, age_at_admission int, charlson_score int, age_points int, adjusted_score int",
        [
            ("P001", 85, 0, 4, 4),
            ("P002", 84, 1, 4, 5),
            ("P003", 83, 3, 4, 7),
            ("P004", 82, 1, 4, 5),
            ("P005", 81, 2, 4, 6),
            ("P008", 80, 1, 4, 5),
            ("P010", 83, 0, 4, 4),
        ],
    ),
    "omt_distribution": (
        "population string, omt_score int, patients long, pct double,"
        " population_size long, cohort_size long, population_pct double",
        expected_distribution_rows("cardiovascular", [2, 1, 2, 0, 0])
        + expected_distribution_rows("any", [4, 1, 2, 0, 0]),
    ),
    "omt_rule_sensitivity": (
        "omt_rule string, omt_score int, patients long, events long, mortality_pct double",
        expected_mortality_rows("all_time", {0: (7, 3), 1: (1, 0), 2: (2, 1)})
        + expected_mortality_rows("before_admission", {0: (10, 4)})
        + expected_mortality_rows("four_classes", {0: (7, 3), 2: (2, 1), 3: (1, 0)}),
    ),
    "distinct_counts": (
        "table_name string, column_name string, distinct_values long, repeated_values long, has_null boolean",
        [
            ("patient", "patient_id", 10, 0, False),
            ("stay", "patient_id", 10, 9, False),
            ("stay", "hosp_id", 20, 4, False),
            ("stay", "stay_id", 0, 0, True),
            ("unit_mapping", "unit_code", 5, 5, False),
            ("document_data", "patient_id", 7, 7, False),
            ("document_data", "document_data_id", 0, 0, True),
            ("document_data", "concept_code", 11, 3, False),
            ("traitement", "patient_id", 7, 4, False),
            ("traitement", "ent_id", 0, 0, True),
            ("traitement", "code_atc", 11, 1, False),
        ],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_schema_and_rows(spark, ten_patients_dir, name):
    (schema, rows), result = EXPECTED[name], JOBS[name](spark, ten_patients_dir)
    assert result.schema.simpleString() == StructType.fromDDL(schema).simpleString()
    assert_rows_equal(result, rows)


def test_stays_with_icu_flags_only_icu_stays(spark, ten_patients_dir):
    stays = JOBS["stays_with_icu"](spark, ten_patients_dir).collect()
    icu_stays = [
        (row.hosp_id, row.unit_code, row.unit_name, row.icu_unit_flag)
        for row in stays
        if row.icu_unit_flag
    ]
    assert len(stays) == 24
    assert_rows_equal(
        icu_stays,
        [(4002, "105", "Réanimation tours", 1), (8002, "105", "Réanimation tours", 1)],
    )


def test_dictionary_comorbidities_uses_only_history_diagnoses(
    spark, ten_patients_dir, tmp_path
):
    (tmp_path / "own.json").write_text(
        json.dumps({"Heart": {"I25": "", "I48": "", "I50": ""}, "Lung": {"J960": ""}})
    )
    matches = JOBS["dictionary_comorbidities"](
        spark, ten_patients_dir, dictionary=f"{tmp_path}/own.json"
    )
    expected = [
        ("own", "Heart", "P001", 1, 2),
        ("own", "Heart", "P003", 1, 1),
        ("own", "Heart", "P010", 1, 1),
    ]
    assert_rows_equal(matches, expected)
