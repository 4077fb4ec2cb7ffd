"""Test jobs on small synthetic cohorts against hand-calculated expected results."""

import math
from datetime import datetime, timedelta

import pytest

from tests.compare import assert_rows_equal
from tests.sample_data import write_tables
from wardline.catalog import JOBS

UNITS = [{"centre": "c", "unit_code": "icu", "unit_name": "Réanimation"}]


def day(offset: float | None) -> datetime | None:
    return None if offset is None else datetime(2020, 1, 1, 12) + timedelta(offset)


def make_stays(*visits: tuple) -> list[dict]:
    """Build a single-visit hospitalisation from each `(patient, admission day, discharge day, flag, unit)` tuple."""
    return [
        {
            "patient_id": patient_id,
            "centre": "c",
            "hosp_id": hosp_id,
            "inclusion_flag": flag,
            "unit_code": unit,
        }
        | {
            f"{level}_admission_datetime": day(admission_day)
            for level in ("hosp", "unit")
        }
        | {
            f"{level}_discharge_datetime": day(discharge_day)
            for level in ("hosp", "unit")
        }
        for hosp_id, (
            patient_id,
            admission_day,
            discharge_day,
            flag,
            unit,
        ) in enumerate(visits)
    ]


def make_deaths(**death_days: int) -> list[dict]:
    return [
        {"patient_id": patient_id, "external_death_date": day(offset).date()}
        for patient_id, offset in death_days.items()
    ]


def make_history_tables(**codes: str) -> dict[str, list[dict]]:
    """Build tables giving each patient one prior hospitalisation with the given codes and a later inclusion stay."""
    visits = make_stays(
        *(
            (patient_id, offset, offset, flag, "ward")
            for offset, flag in ((-9, 0), (0, 1))
            for patient_id in codes
        )
    )
    visit_codes = [
        (visit, code)
        for visit, patient_codes in zip(visits, codes.values())
        for code in patient_codes.split(" ")
    ]
    facts = [
        visit | {"terminology_code": "CIM-10", "concept_code": code}
        for visit, code in visit_codes
    ]
    return {"stay": visits, "document_data": facts}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, tables: dict, **options):
        return JOBS[name](
            spark,
            write_tables(tmp_path / "in", {"unit_mapping": UNITS} | tables),
            **options,
        )

    return run_job


def test_days_out_of_hospital(spark, run, tmp_path):
    # Patient A is in hospital on days 0 to 12, 60 to 63, 100 and 364.
    visits = [
        ("A", 0, 9, 1, "icu"),
        ("A", -5, 2, 0, "ward"),
        ("A", 8, 12, None, "ward"),
        ("A", 60, 63, 0, "ward"),
    ]
    visits += [
        ("A", 100, 90, 0, "ward"),
        ("A", 364, 400, 0, "ward"),
        ("A", None, 200, 0, "ward"),
    ]
    visits += [
        ("B", 0, 30, 1, "icu"),
        ("C", 0, None, 1, "ward"),
        ("D", 0, 1, 1, "ward"),
    ]
    visits += [("E", 0, 1, 1, "ward"), ("F", None, 1, 1, "ward")]
    tables = {"stay": make_stays(*visits), "patient": make_deaths(B=20, D=0, E=-1)}
    result_df = run("study_days_out_of_hospital", tables, output_dir=str(tmp_path))
    z = (1.5 - 2) / math.sqrt(4 * (5 - 6 / 12) / 12)
    rank_stats = 1.5 / 4, z, math.erfc(-z / math.sqrt(2))
    assert_rows_equal(
        result_df,
        [
            (1, 346, 1, *rank_stats),
            (1, 0, 1, *rank_stats),
            (0, 364, 1, *rank_stats),
            (0, 0, 1, *rank_stats),
        ],
    )
    tables_dir = f"{tmp_path}/study_days_out_of_hospital_tables"
    expected_days = [
        ("A", 1, 365, 19, 346),
        ("B", 1, 20, 20, 0),
        ("C", 0, 365, 1, 364),
        ("D", 0, 0, 0, 0),
    ]
    assert_rows_equal(spark.read.parquet(f"{tables_dir}/hospital_days"), expected_days)
    assert_rows_equal(
        spark.read.parquet(f"{tables_dir}/excluded").select("patient_id", "time_days"),
        [("E", -1), ("F", None)],
    )


@pytest.mark.parametrize(
    ("unit", "test"), [("icu", (0.5, 0.0, 1.0)), ("ward", (None, None, None))]
)
def test_rank_test_handles_all_ties_or_missing_group(run, unit, test):
    tables = {
        "stay": make_stays(("A", 0, 4, 1, unit), ("B", 0, 4, 1, "ward")),
        "patient": [],
    }
    assert {row[3:] for row in run("study_days_out_of_hospital", tables).collect()} == {
        test
    }


def test_multimorbidity_patterns(run):
    tables = make_history_tables(
        A="I500 I509 E11 N18",
        B="I50 E119 N185 J44",
        C="I501 E110",
        D="i50 N18 J44",
        E="",
    )
    patterns_df = run(
        "multimorbidity_patterns",
        tables | {"patient": make_deaths(A=3)},
        min_patients=1,
        one_in=4,
    )
    expected = [
        (["E11", "I50"], 2, 3, 1, 100 / 3, 5 / 3),
        (["E11", "I50", "N18"], 3, 2, 1, 50.0, 50 / 27),
    ]
    expected += [([stem, "N18"], 2, 2, 1, 50.0, 10 / 9) for stem in ("E11", "I50")]
    assert_rows_equal(patterns_df, [*expected, (["J44", "N18"], 2, 2, 0, 0.0, 5 / 3)])


def test_recovers_drug_codes_by_strict_majority(run):
    mentions = [
        ("A", "Bisoprolol", "c07ab07", "C07AB07", "own", 1, 1),
        ("B", "BISOPROLOL ", " C07AB07 ", "C07AB07", "own", 0, 1),
        ("C", "bisoprolol", "N02BE01", "N02BE01", "own", 0, 0),
        ("D", "\tbisôprolol", " ", "C07AB07", "name", 1, 2),
        ("D", "tied", "C09AA05", "C09AA05", "own", 1, 2),
        ("E", "tied", "N02BE01", "N02BE01", "own", 0, 0),
        ("E", "tied", None, None, "none", 0, 0),
        ("F", None, "C03DA01", "C03DA01", "own", 1, 1),
        ("G", "", None, None, "none", 0, 0),
    ]
    mentions = [(str(ent_id), *mention) for ent_id, mention in enumerate(mentions)]
    rows = [
        dict(zip(("ent_id", "patient_id", "ent_name", "code_atc"), mention))
        for mention in mentions
    ]
    recovered_df = run("recover_drug_codes", {"traitement": rows + rows[2:5] * 3})
    assert_rows_equal(recovered_df, [mention[:2] + mention[4:] for mention in mentions])


def test_published_scores_do_not_require_score_table(run):
    scores_df = run(
        "published_scores",
        make_history_tables(
            A="I219 C509 C780", B="F001 F009 G819 G309", C="N390 N179", D="Z000"
        ),
    )
    expected = [
        ("A", 2, 7, 6, 0, 0.0, "low"),
        ("B", 2, 3, 4, 3, 15.5, "high"),
        ("C", 0, 0, 0, 2, 5.0, "intermediate"),
    ]
    assert_rows_equal(scores_df, [*expected, ("D", 0, 0, 0, 0, 0.0, "low")])


def test_therapy_coverage(run):
    # Beta-blocker on days 0 to 14, ACE inhibitor on days 9 to 19, and aldosterone antagonist on day 10 only.
    intervals = [
        ("C07AB07", 20191201, 20200110),
        ("C07AB02", 20200105, 20200115),
        ("C09AA05", 20200110, 20201231),
    ]
    intervals += [("C03DA01", 20200111, 20200101), ("C03CA01", 20200231, 20200301)]
    mentions = [
        dict(zip(("code_atc", "ent_start", "ent_end"), interval), patient_id="A")
        for interval in intervals
    ]
    visits = make_stays(
        ("A", 0, 1, 1, "ward"), ("B", 0, 1, 1, "ward"), ("C", 0, 1, 1, "ward")
    )
    coverage_df = run(
        "therapy_coverage",
        {"stay": visits, "patient": make_deaths(A=20, C=0), "traitement": mentions},
    )
    assert_rows_equal(
        coverage_df,
        [("A", 20, 15, 11, 0, 1, 0, 1, 27 / 20), ("B", 365, 0, 0, 0, 0, 0, 0, 0.0)],
    )


def test_readmission_results_and_exclusions(spark, run, tmp_path):
    visits = [(patient_id, 0, 5, 1, "ward") for patient_id in "ABCDE"] + [
        ("A", 15, 16, 0, "ward"),
        ("D", 5, 6, 0, "ward"),
    ]
    visits += [
        ("C", 25, 26, 1, "icu"),
        ("F", None, 1, 1, "ward"),
        ("G", 0, None, 1, "ward"),
        ("H", 3, 2, 1, "ward"),
    ]
    tables = {"stay": make_stays(*visits), "patient": make_deaths(B=15, C=25, E=5)}
    expected = [
        (0, 10, 4, 1, 1, 0, 0.5, 0.25, 0.25),
        (0, 20, 2, 1, 0, 0, 0.25, 0.5, 0.25),
    ]
    expected += [(0, 365, 1, 0, 0, 1, 0.25, 0.5, 0.25)]
    assert_rows_equal(
        run("study_readmission", tables, output_dir=str(tmp_path)), expected
    )
    reasons = (
        "dead by discharge",
        "admission unknown",
        "discharge unknown",
        "discharge before admission",
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/study_readmission_tables/excluded"),
        zip("EFGH", reasons),
    )


def test_icu_occupancy(run):
    visits = [
        ("A", 0, 1, 1, "icu"),
        ("A", 1, 2, 0, "icu"),
        ("B", 1.4, 1.6, None, "icu"),
        ("C", 0, 9, 1, "ward"),
    ]
    visits += [("D", 4, 4, 1, "icu"), ("E", 0.1, 0, 1, "icu"), ("F", 0, None, 1, "icu")]
    counts_by_day = {0: (1, 1), 1: (2, 1), 2: (2, 0), 4: (1, 1)}
    occupancy_df = run("stream_icu_occupancy", {"stay": make_stays(*visits)})
    assert_rows_equal(
        occupancy_df,
        [
            ("c", day(offset).date(), *counts)
            for offset, counts in counts_by_day.items()
        ],
    )
