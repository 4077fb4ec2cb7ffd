"""Test the tables that jobs write to their output directory in addition to the returned result."""

from urllib.parse import unquote

import pandas as pd
import pytest

from tests.compare import assert_matches_sql
from tests.interruption import stopped_while_saving
from wardline.plans import audits, cohort, followup, studies, survival
from wardline.sources.results import ResultTable, read_table
from wardline.statements import build_query


def test_rebuild_overwrites_patient_table(
    spark, ten_patients_dir, awkward_dir, tmp_path
):
    for input_dir in (ten_patients_dir, awkward_dir):
        cohort.patient_table(spark, input_dir, output_dir=str(tmp_path))
    saved_df = spark.read.parquet(f"{tmp_path}/patient_table")
    assert_matches_sql(saved_df, build_query("patient_table"), awkward_dir)
    assert pd.read_parquet(tmp_path / "patient_table").shape == (saved_df.count(), 32)


def test_failed_rebuild_preserves_existing_table(
    spark, ten_patients_dir, awkward_dir, tmp_path
):
    cohort.patient_table(spark, ten_patients_dir, output_dir=str(tmp_path))
    with stopped_while_saving("patient_table"):
        cohort.patient_table(spark, awkward_dir, output_dir=str(tmp_path))
    assert_matches_sql(
        read_table(spark, f"{tmp_path}/patient_table"),
        build_query("patient_table"),
        ten_patients_dir,
    )
    assert pd.read_parquet(tmp_path / "patient_table").shape == (10, 32)


def test_rerun_overwrites_extract_with_empty_result(
    spark, ten_patients_dir, empty_dir, tmp_path
):
    for input_dir, n_patients in ((ten_patients_dir, 2), (empty_dir, 0)):
        studies.study_population_extracts(
            spark, input_dir, output_dir=str(tmp_path), populations=["icu"]
        )
        assert pd.read_parquet(
            tmp_path / "study_population_extracts_tables" / "icu"
        ).shape == (n_patients, 35)


def test_incomplete_result_is_treated_as_missing(spark, tmp_path):
    result = ResultTable(spark, f"{tmp_path}/result")
    with stopped_while_saving("result"):
        result.replace(spark.range(5))
    with pytest.raises(FileNotFoundError):
        read_table(spark, result.path)
    assert result.replace(spark.range(4, numPartitions=2)).exists()
    next((tmp_path / "result").glob("part-*")).unlink()
    assert not result.exists()


def test_replace_backs_up_only_previous_run_result(spark, tmp_path):
    ResultTable(spark, f"{tmp_path}/result").replace(spark.range(3))
    ResultTable(spark, f"{tmp_path}/result").replace(spark.range(4)).replace(
        spark.range(5)
    )
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert (
        len(pd.read_parquet(backup_dir)),
        len(pd.read_parquet(tmp_path / "result")),
    ) == (3, 5)


def test_replace_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/theirs")
    with pytest.raises(FileExistsError):
        ResultTable(spark, f"{tmp_path}/theirs").replace(spark.range(5))
    assert read_table(spark, f"{tmp_path}/theirs").count() == 3


def test_link_audit_saves_orphan_rows(spark, awkward_dir, tmp_path):
    audits.link_audit(spark, awkward_dir, output_dir=str(tmp_path))
    for check, (table, referenced_table, join_keys) in audits.FOREIGN_KEYS.items():
        orphans_sql = f"SELECT * FROM {table} ANTI JOIN {referenced_table} USING ({', '.join(join_keys)})"
        assert_matches_sql(
            read_table(spark, f"{tmp_path}/link_audit_tables/{check}"),
            orphans_sql,
            awkward_dir,
        )


def test_null_counts_are_reported_before_dropping_incomplete_cases(
    spark, awkward_dir, tmp_path
):
    followup.complete_cases(spark, awkward_dir, output_dir=str(tmp_path))
    null_counts_df = read_table(spark, f"{tmp_path}/complete_cases_tables/null_counts")
    assert_matches_sql(null_counts_df, build_query("analysis_null_counts"), awkward_dir)


def test_survival_curves_are_partitioned_by_centre(spark, small_dir, tmp_path):
    curves_df = survival.survival_by_centre(spark, small_dir, output_dir=str(tmp_path))
    partition_dirs = {unquote(file.parent.name) for file in tmp_path.rglob("*.parquet")}
    assert partition_dirs == {f"centre={row.centre}" for row in curves_df.collect()}
