"""Tests against hand-calculated results for a ten-patient cohort, scored with the built-in published weights."""

import json

import pytest

from tests.compare import assert_rows_equal
from wardline.models.newton import NOT_IDENTIFIED
from wardline.plans import (
    audits,
    cohort,
    followup,
    regression,
    reports,
    scores,
    survival,
)
from wardline.presets.diseases import DISEASES
from wardline.presets.drugs import DRUG_CLASSES
from wardline.sources.results import ResultTable

METRIC_COLUMNS = [
    "hosp_id",
    "icu_stay_flag",
    "age_at_admission",
    "omt_score",
    "charlson_score",
    "hfrs_score",
    "death_flag",
]
EXPECTED = {
    "P001": (1002, 0, 85, 2, 0, 0.0, 1),
    "P002": (2002, 0, 84, 0, 1, 0.0, 0),
    "P003": (3002, 0, 83, 2, 3, 1.4, 1),
    "P004": (4002, 1, 82, 1, 1, 0.0, 0),
    "P005": (5002, 0, 81, 0, 2, 0.0, 1),
    "P006": (6002, 0, 81, 0, 0, 0.0, 0),
    "P007": (7001, 0, 81, 0, 0, 0.0, 0),
    "P008": (8002, 1, 80, 0, 1, 3.7, 1),
    "P009": (9002, 0, 83, 0, 0, 0.0, 0),
    "P010": (10002, 0, 83, 0, 0, 0.0, 1),
}
EXPECTED_FLAGS = {
    "P001": ["ischemic_heart_disease", "atrial_fibrillation", "beta_blocker", "acei"],
    "P002": ["diabetes"],
    "P003": [
        "heart_failure",
        "chronic_kidney_disease",
        "beta_blocker",
        "anti_aldosterone",
        "furosemide",
    ],
    "P004": ["ischemic_heart_disease", "beta_blocker"],
    "P005": ["active_cancer", "dyslipidemia"],
    "P008": ["prior_stroke"],
    "P010": ["atrial_fibrillation"],
}


@pytest.fixture(scope="module")
def saved(spark, ten_patients_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("saved")
    cohort.patient_table(spark, ten_patients_dir, output_dir=str(output_dir))
    return f"{output_dir}/patient_table"


def test_patient_table(spark, saved):
    patients = ResultTable(spark, saved).read()
    assert_rows_equal(
        patients.select("patient_id", *METRIC_COLUMNS),
        [(patient_id, *values) for patient_id, values in EXPECTED.items()],
    )
    for row in patients.collect():
        assert [
            flag for flag in (*DISEASES, *DRUG_CLASSES) if row[flag] != 0
        ] == EXPECTED_FLAGS.get(row.patient_id, [])


def test_updated_charlson_weights(spark, ten_patients_dir):
    nonzero_scores = scores.charlson_index(spark, ten_patients_dir).filter(
        "charlson_alt_score > 0"
    )
    assert_rows_equal(
        nonzero_scores.select("patient_id", "charlson_alt_score"),
        [("P003", 3), ("P005", 2)],
    )


@pytest.mark.parametrize(
    ("job", "times", "deaths"),
    [
        (
            followup.followup_fixed_horizon,
            [79, 365, 365, 365, 44, 365, 365, 209, 365, 21],
            "1000100101",
        ),
        (
            followup.followup_last_seen_horizon,
            [78, 365, 365, 365, 43, 235, 27, 208, 365, 20],
            "1000100101",
        ),
        (
            followup.followup_open_ended,
            [78, 877, 604, 1367, 43, 235, 27, 208, 1783, 20],
            "1010100101",
        ),
    ],
)
def test_followup_from_saved_table(spark, ten_patients_dir, saved, job, times, deaths):
    assert_rows_equal(
        job(spark, ten_patients_dir, patient_table=saved),
        zip(EXPECTED, times, map(int, deaths)),
    )


def test_overall_curve_requires_only_saved_table(spark, saved):
    curve = (
        survival.km_overall(spark, None, patient_table=saved)
        .orderBy("time_days")
        .collect()
    )
    assert [row.time_days for row in curve] == [0, 21, 44, 79, 209, 365]
    assert [row.survival for row in curve] == pytest.approx(
        [1, 0.9, 0.8, 0.7, 0.6, 0.6]
    )
    assert (curve[-1].ci_lower, curve[-1].ci_upper) == pytest.approx(
        (0.252669, 0.827221), abs=1e-6
    )


def test_selects_subcohort_from_plain_parquet_copy(spark, saved, tmp_path):
    ResultTable(spark, saved).read().write.parquet(f"{tmp_path}/copy")
    condition = "any_comorbidity = 1 AND cv_history = 0"
    subcohort = cohort.select_subcohort(
        spark, None, patient_table=f"{tmp_path}/copy", where=condition
    )
    assert_rows_equal(subcohort.select("patient_id"), [("P002",), ("P005",)])


def test_cohort_attrition_stage_counts(spark, ten_patients_dir):
    stages = (
        audits.cohort_attrition(spark, ten_patients_dir).orderBy("stage_no").collect()
    )
    assert [row.row_count for row in stages] == [24, 20, 11, 10, 9, 9, 17, 12, 10]


def test_untreated_patients(spark, ten_patients_dir):
    assert_rows_equal(
        audits.untreated_patients(spark, ten_patients_dir),
        [("P005",), ("P007",), ("P009",)],
    )


def test_model_is_not_identified_with_single_furosemide_patient(
    spark, saved, tmp_path, caplog
):
    summary = regression.study_cox_omt_furosemide(
        spark, None, patient_table=saved, output_dir=str(tmp_path)
    )
    assert_rows_equal(
        summary, [(term, *[None] * 7) for term in regression.build_therapy_terms()]
    )
    statistics = ResultTable(
        spark, f"{tmp_path}/study_cox_omt_furosemide_tables/fit_statistics"
    ).read()
    assert_rows_equal(statistics, [(5, 3, *[None] * 6, NOT_IDENTIFIED)])
    assert NOT_IDENTIFIED in caplog.text


def test_custom_dictionary_defines_disease_columns(
    spark, ten_patients_dir, tmp_path, caplog
):
    diseases = {
        "Antécédent d'A.V.C.": {"I69": ""},
        "Tumeur `maligne`": {"C00-C97": ""},
        "À définir": {"": ""},
    }
    dictionary_path = tmp_path / "diseases.json"
    dictionary_path.write_text(
        json.dumps(diseases, ensure_ascii=False), encoding="utf-8"
    )
    rows = cohort.patient_table(
        spark, ten_patients_dir, dictionary=str(dictionary_path), subcodes=True
    ).collect()
    assert [
        [row.patient_id for row in rows if row[disease]] for disease in diseases
    ] == [["P008"], ["P005"], []]
    assert "'À définir' lists no code" in caplog.text


def test_reports_use_dictionary_of_saved_table(spark, ten_patients_dir, tmp_path):
    diseases = {"A.F.": {"I48": ""}, "Kidney `x`": {"N18": ""}, "None": {"Q00": ""}}
    (tmp_path / "own.json").write_text(json.dumps(diseases))
    options = {"dictionary": f"{tmp_path}/own.json", "cardiovascular": ["A.F."]}
    cohort.patient_table(spark, ten_patients_dir, output_dir=str(tmp_path), **options)

    def run_job(job, **options):
        return job(spark, None, patient_table=f"{tmp_path}/patient_table", **options)

    expected = [
        ("A.F.", "acei", 2, 1, 50.0),
        ("Kidney `x`", "acei", 1, 0, 0.0),
        ("None", "acei", 0, 0, 0.0),
    ]
    assert_rows_equal(run_job(reports.prevalence_matrix, drugs=["acei"]), expected)
    assert_rows_equal(
        run_job(reports.medication_by_comorbidity, drugs=["acei"]),
        [("A.F.", 2, 20.0, 50.0, 0, 2)],
    )
    sizes = (
        run_job(reports.omt_distribution)
        .select("population", "population_size")
        .distinct()
    )
    assert_rows_equal(sizes, [("any", 3), ("cardiovascular", 2)])
    baseline = run_job(
        reports.baseline_display_table, diseases=["Kidney `x`"], drugs=[]
    )
    assert baseline.tail(1)[0][1:3] == ("Kidney `x`", "1 (10.0%)")
    assert_rows_equal(
        run_job(survival.crosstab_margins).filter("level = '1'"), [("1", 0, 2, 2)]
    )
    assert_rows_equal(
        run_job(reports.dictionary_reports, drugs=["acei"]),
        [
            ("own", "A.F.", 2, 20.0, 0, 0.0, 2, 25.0, 50.0, 0, 2),
            ("own", "Kidney `x`", 1, 10.0, 0, 0.0, 1, 12.5, 0.0, 2, 2),
            ("own", "None", 0, 0.0, 0, 0.0, 0, 0.0, 0.0, None, None),
        ],
    )
