"""Test the full study pipeline end to end, including resuming an interrupted run."""

from pathlib import Path

import pandas as pd
import pytest

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.interruption import stopped_while_saving
from tests.sample_data import ten_patients, write_tables
from wardline.plans import cohort, reports, run_all
from wardline.sources.results import ResultTable
from wardline.statements import has_statement, build_query

OUTPUT_TABLES = ["patient_table", *(analysis.__name__ for analysis in run_all.ANALYSES)]


def list_part_files(output_dir: str) -> dict[str, set]:
    return {name: set(Path(output_dir, name).glob("part-*")) for name in OUTPUT_TABLES}


@pytest.fixture(scope="module")
def resumed(spark, medium_dir, tmp_path_factory) -> tuple[str, list, dict]:
    """Interrupt and resume a run. Return its output directory, report and the part files present before resuming."""
    output_dir = str(tmp_path_factory.mktemp("study"))
    with stopped_while_saving("study_omt"):
        run_all.study_run_all(spark, medium_dir, output_dir=output_dir)
    files_before_resume = list_part_files(output_dir)
    return (
        output_dir,
        run_all.study_run_all(spark, medium_dir, output_dir=output_dir).collect(),
        files_before_resume,
    )


@pytest.fixture(scope="module")
def saved(spark, resumed):
    return lambda name: ResultTable(spark, f"{resumed[0]}/{name}")


def test_resume_recomputes_only_partially_written_result(resumed):
    assert [
        name
        for name, files in list_part_files(resumed[0]).items()
        if files != resumed[2][name]
    ] == ["study_omt"]


def test_report_row_counts_match_parquet_outputs(resumed):
    assert_rows_equal(
        resumed[1],
        [
            (name, len(pd.read_parquet(f"{resumed[0]}/{name}")))
            for name in OUTPUT_TABLES
        ],
    )


@pytest.mark.parametrize("name", list(filter(has_statement, OUTPUT_TABLES)))
def test_saved_results_match_sql(medium_dir, saved, name):
    assert_matches_sql(saved(name).read(), build_query(name), medium_dir)


@pytest.mark.parametrize(
    ("table", "stated"),
    [
        ("baseline_table_tables/display", "baseline_display_table"),
        ("study_icu_tables/suspect_followup", "suspect_followup"),
        ("study_icu_tables/overall_curve", "km_overall"),
        ("study_icu_tables/life_table", "life_table"),
        ("study_icu_tables/outcomes", "outcome_table"),
        ("study_icu_tables/chi_square", "chi_square_test"),
        ("study_icu_tables/logrank", "logrank_two_sample"),
        ("study_omt_tables/at_risk", "at_risk_table"),
    ],
)
def test_supporting_tables_match_sql(medium_dir, saved, table, stated):
    assert_matches_sql(saved(table).read(), build_query(stated), medium_dir)


def test_subcohort_at_risk_table_counts_only_subcohort_patients(medium_dir, saved):
    sql = f"""
        SELECT cv_history, tick_day, count(*) FILTER (time_days > tick_day) AS at_risk
        FROM ({build_query("one_year_outcomes")}), unnest([0, 50, 100, 150, 200, 250, 300, 365]) AS ticks (tick_day)
        WHERE icu_stay_flag = 1
        GROUP BY ALL
    """
    assert_matches_sql(
        saved("study_cv_in_icu_tables/at_risk").read().drop("events", "censored"),
        sql,
        medium_dir,
    )


def test_regression_study_reports_null_counts_and_suspect_followup(medium_dir, saved):
    cv_history_sql = f"SELECT patient_id FROM ({build_query('patient_comorbidities')}) WHERE cv_history = 1"
    suspect_followup_sql = f"SELECT * FROM ({build_query('suspect_followup')}) WHERE patient_id IN ({cv_history_sql})"
    assert_matches_sql(
        saved("study_cox_omt_furosemide_tables/suspect_followup").read(),
        suspect_followup_sql,
        medium_dir,
    )
    gender_nulls_sql = f"""
        SELECT 'gender' AS column_name, count(*) AS row_count, count(*) - count(gender) AS null_count
        FROM ({build_query("one_year_outcomes")}) WHERE cv_history = 1
    """
    null_counts_df = saved("study_cox_omt_furosemide_tables/null_counts").read()
    assert_matches_sql(
        null_counts_df.where("column_name = 'gender'"), gender_nulls_sql, medium_dir
    )
    assert (
        null_counts_df.count() == 10
        and null_counts_df.where(
            "column_name IN ('charlson_score', 'hfrs_score')"
        ).count()
        == 2
    )


def test_long_term_study_reports_exclusions(medium_dir, saved):
    sql = f"SELECT * EXCLUDE followup_rule FROM ({build_query('followup_audit')}) WHERE followup_rule = 'open_ended'"
    assert_matches_sql(
        saved("study_cv_long_term_tables/followup_audit").read(), sql, medium_dir
    )


def test_outputs_are_rebuilt_when_inputs_or_options_change(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(run_all, "ANALYSES", (reports.omt_distribution,))
    output_dir = str(tmp_path / "out")
    mutable_input_dir = write_tables(tmp_path / "in", ten_patients())

    def run_and_check_outputs(input_dir: str) -> None:
        run_all.study_run_all(spark, input_dir, output_dir=output_dir)
        for name in ("patient_table", "omt_distribution"):
            assert_matches_sql(
                spark.read.parquet(f"{output_dir}/{name}"), build_query(name), input_dir
            )

    cohort.patient_table(spark, awkward_dir, output_dir=output_dir, before_index=True)
    run_and_check_outputs(awkward_dir)
    run_and_check_outputs(mutable_input_dir)
    write_tables(
        tmp_path / "in",
        {"traitement": [{"patient_id": "P008", "code_atc": "C07AB07"}]},
        part=1,
    )
    run_and_check_outputs(mutable_input_dir)
