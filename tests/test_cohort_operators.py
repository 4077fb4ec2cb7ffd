"""Edge-case tests for the cohort operators. All patient data is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal, run_sql
from tests.sample_data import generate_edge_case_tables, write_tables
from wardline.operators import followup, scores
from wardline.operators.history import HistoryProfile
from wardline.operators.hospitalizations import (
    cohort_history,
    collapse,
    pick_index,
    drop_post_index_history,
)
from wardline.operators.treatments import patient_therapy, therapy_periods
from wardline.plans import cohort, updates
from wardline.presets.diseases import DISEASES
from wardline.presets.scores import PUBLISHED_SCORE_TABLES
from wardline.sources.schemas import SCHEMAS
from wardline.statements import build_query

STAY_SCHEMA = "patient_id string, hosp_id bigint, centre string, hosp_admission_datetime timestamp_ntz, inclusion_flag bigint"
DIAGNOSIS_SCHEMA = (
    "patient_id string, hosp_id bigint, centre string, concept_code string"
)
EARLY = datetime(2020, 1, 1, 10)
LATE = datetime(2021, 1, 1)


def test_index_hospitalization_selection(frame):
    stays = [
        ("earliest", 1, "a", LATE, 1),
        ("earliest", 2, "a", EARLY, 1),
        ("tie", 2, "a", EARLY, 1),
        ("tie", 1, "é", EARLY, 1),
        ("tie", 1, "z", EARLY, 1),
        ("undated", 1, "a", EARLY, 1),
        ("undated", 2, "a", None, 1),
        ("both flags", 1, "a", LATE, 1),
        ("both flags", 2, "a", LATE, 1),
        ("both flags", 2, "a", EARLY, 0),
        ("never included", 1, "a", EARLY, 0),
        ("never included", 2, "a", EARLY, None),
    ]
    assert_rows_equal(
        pick_index(collapse(frame(stays, STAY_SCHEMA))).select(
            "patient_id", "hosp_id", "centre"
        ),
        [
            ("earliest", 2, "a"),
            ("tie", 1, "z"),
            ("undated", 2, "a"),
            ("both flags", 2, "a"),
        ],
    )


def test_history_is_not_limited_to_pre_index_stays_by_default(frame):
    visits = [(1, LATE, 1), (2, EARLY, 0), (3, LATE, 0), (4, None, 0), (5, EARLY, None)]
    stays = frame(
        [
            *(("p", hosp_id, "a", *rest) for hosp_id, *rest in visits),
            ("outsider", 6, "a", EARLY, 0),
        ],
        STAY_SCHEMA,
    )
    assert_rows_equal(cohort_history(stays).select("hosp_id"), [(2,), (3,), (4,)])
    assert_rows_equal(
        cohort_history(drop_post_index_history(stays)).select("hosp_id"), [(2,)]
    )


def test_patient_table_with_alternative_rules_matches_sensitivity_counts(
    spark, awkward_dir
):
    patients = cohort.patient_table(
        spark, awkward_dir, subcodes=True, before_index=True
    )
    counts = (
        patients.unpivot([], list(DISEASES), "disease", "flag")
        .groupBy("disease")
        .sum("flag")
    )
    sql = f"SELECT disease, prefix_before FROM ({build_query('comorbidity_rule_sensitivity')})"
    assert_rows_equal(counts, run_sql(sql, awkward_dir)[1])


def test_therapy_score(frame):
    drugs = {
        "acei and arb": ["C09AA05", "C09DX01"],
        "arni": ["C09DX04"],
        "lower case": ["c07ab02"],
        "uncoded": [None],
    }
    rows = [(patient_id, code) for patient_id, codes in drugs.items() for code in codes]
    drug_mentions = frame(rows, "patient_id string, code_atc string")
    assert_rows_equal(
        patient_therapy(drug_mentions).select("patient_id", "omt_score"),
        zip(drugs, [1, 0, 1, 0]),
    )


def test_therapy_periods(frame):
    patients = frame(
        [("treated", EARLY, 30, 1), ("untreated", EARLY, 0, 1)],
        "patient_id string, hosp_admission_datetime timestamp_ntz, time_days int, event int",
    )
    drug_starts = [
        ("C07AB07", 20191231),
        ("C09AA05", 20200110),
        ("C09CA01", 20200105),
        ("C03DA01", 20200131),
    ]
    drug_mentions = frame(
        [("treated", *drug) for drug in drug_starts],
        "patient_id string, code_atc string, ent_start bigint",
    )
    expected = [
        ("treated", 1, 0, 4, 0),
        ("treated", 2, 5, 30, 1),
        ("untreated", 0, 0, 0, 1),
    ]
    assert_rows_equal(therapy_periods(patients, drug_mentions), expected)


def test_followup_rule_boundaries(frame):
    # Maps (days from admission to death, days to last contact) to the expected (time, event) for each rule.
    cases = {
        (-1, 10): [(-1, 1), (9, 0), (-1, 1)],
        (0, None): [(0, 1), (365, 0), (0, 1)],
        (1, None): [(1, 1), (0, 1), (0, 1)],
        (364, 5): [(364, 1), (363, 1), (363, 1)],
        (365, None): [(365, 0), (364, 1), (364, 1)],
        (366, 400): [(365, 0), (365, 0), (365, 1)],
        (None, None): [(365, 0), (365, 0), (None, 0)],
        (None, -1): [(365, 0), (-1, 0), (-1, 0)],
    }

    def offset_to_date(offset: int | None) -> date | None:
        return None if offset is None else EARLY.date() + timedelta(days=offset)

    patients = frame(
        [(str(case), EARLY, *map(offset_to_date, case)) for case in cases],
        "patient_id string, hosp_admission_datetime timestamp_ntz, death_date date, last_seen_date date",
    )
    assert_rows_equal(
        followup.apply_all_followup_rules(patients).select(
            "patient_id", "followup_rule", "time_days", "event"
        ),
        [
            (str(case), rule, *result)
            for case in cases
            for rule, result in zip(followup.FOLLOWUP_RULES, cases[case])
        ],
    )


def compute_scores(
    frame, codes_by_patient: dict[str, list[str]], table: str, rules: list[tuple]
):
    """Compute Charlson or frailty scores for patients with one hospitalisation each."""
    diagnoses = frame(
        [
            (patient_id, 1, "a", code)
            for patient_id, codes in codes_by_patient.items()
            for code in codes
        ],
        DIAGNOSIS_SCHEMA,
    )
    profile = HistoryProfile(
        scores=scores.score_rules(**{table: frame(rules, SCHEMAS[table])})
    )
    scores_df = profile.per_hospitalization(
        diagnoses.drop("concept_code").distinct(), diagnoses
    )
    columns = (
        cohort.CHARLSON_COLUMNS if table == "charlson_map" else cohort.FRAILTY_COLUMNS
    )
    return scores_df.select("patient_id", *columns)


def test_severe_charlson_category_supersedes_mild_category(frame):
    codes = {
        "diabetes": ["E119", "E112"],
        "cancer": ["C349", "C780"],
        "liver": ["K703", "K721"],
        "twice": ["I21", "I22"],
    }
    result = compute_scores(
        frame, codes, "charlson_map", PUBLISHED_SCORE_TABLES["charlson_map"]
    )
    assert_rows_equal(
        result,
        [
            ("diabetes", 1, 2, 1),
            ("cancer", 1, 6, 6),
            ("liver", 1, 3, 4),
            ("twice", 1, 1, 0),
        ],
    )


def test_prefixes_are_literal_and_may_be_empty(frame):
    rules = [
        ("", "any", 1, 1, None),
        ("I_%", "odd", 10, 10, None),
        ("K1", "self", 100, 100, "self"),
    ]
    result = compute_scores(
        frame, {"a": ["I21", ""], "b": ["I_%1"], "c": ["K10"]}, "charlson_map", rules
    )
    assert_rows_equal(result, [("a", 1, 1, 1), ("b", 2, 11, 11), ("c", 1, 1, 1)])


def test_each_frailty_stem_counts_once(frame):
    published_weights = PUBLISHED_SCORE_TABLES["frailty_map"]
    assert (len(published_weights), sum(weight for _, weight in published_weights)) == (
        109,
        Decimal("173.2"),
    )
    codes = {
        "stroke": ["I693", "I694", "i69"],
        "everything": [stem + "9" for stem, _ in published_weights],
    }
    result = compute_scores(frame, codes, "frailty_map", published_weights)
    assert sorted(map(tuple, result.collect())) == [
        ("everything", 109, 173.2),
        ("stroke", 1, 3.7),
    ]


def test_summary_contains_only_matched_rules(frame):
    rules = [(f"Z{i:05d}", f"category {i}", 1, 1, None) for i in range(20_000)]
    profile = HistoryProfile(
        scores=scores.score_rules(charlson_map=frame(rules, SCHEMAS["charlson_map"]))
    )
    diagnoses = frame(
        [("a", 1, "a", code) for code in ("Z00007", "Z000071", "I21")], DIAGNOSIS_SCHEMA
    )
    (summary,) = profile.summarize(
        profile.evidence(diagnoses.drop("concept_code"), diagnoses)
    ).collect()
    assert len(summary) == 5 and [rule.category for rule in summary.rules] == [
        "category 7"
    ]


@pytest.mark.parametrize("size", [1_500, 5_000])
def test_score_tables_support_thousands_of_categories(spark, tmp_path, size):
    tables = generate_edge_case_tables()
    prefixes = [f"{chr(ord('A') + i % 26)}{i // 26:02d}" for i in range(size)]
    tables["charlson_map"] += [
        {
            "code_prefix": prefix,
            "category": prefix,
            "weight": 1 + i % 5,
            "alt_weight": 1,
            "cancels": prefixes[i // 2],
        }
        for i, prefix in enumerate(prefixes)
    ]
    tables["frailty_map"] = [
        {"code_stem": stem, "weight": Decimal(i % 90) / 10}
        for i, stem in enumerate(prefixes)
    ]
    full_dir = write_tables(tmp_path / "in", tables)
    output_dir = str(tmp_path / "out")
    initial_dir = write_tables(
        tmp_path / "early", tables | {"document_data": tables["document_data"][::2]}
    )
    assert_matches_sql(
        cohort.patient_table(spark, initial_dir, output_dir=output_dir),
        build_query("patient_table"),
        initial_dir,
    )
    refreshed = updates.patient_table_refresh(
        spark, full_dir, output_dir=output_dir
    ).drop("merge_action")
    assert_matches_sql(refreshed, build_query("patient_table"), full_dir)
