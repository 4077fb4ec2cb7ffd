"""Tests for the command-line interface."""

import pytest

from wardline.catalog import JOBS
from wardline.cli import main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_downstream_job_reads_saved_output(spark, ten_patients_dir, tmp_path, capsys):
    main(
        [
            "patient_table",
            ten_patients_dir,
            "--output-dir",
            str(tmp_path),
            "--show",
            "1",
        ]
    )
    assert "patient_id" in capsys.readouterr().out
    input_args = ["--patient-table", f"{tmp_path}/patient_table"]
    main(
        [
            "km_by_group",
            *input_args,
            "--group",
            "gender",
            "--save",
            f"{tmp_path}/curves",
        ]
    )
    assert {
        row.gender for row in spark.read.parquet(f"{tmp_path}/curves").collect()
    } == {"F", "M"}


def test_parses_integer_and_list_options(spark, ten_patients_dir, tmp_path):
    main(["cohort_preview", ten_patients_dir, "--rows", "3", "--save", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).count() == 3
    main(
        [
            "prevalence_matrix",
            ten_patients_dir,
            "--diseases",
            "diabetes",
            "cirrhosis",
            "--save",
            str(tmp_path),
        ]
    )
    assert spark.read.parquet(str(tmp_path)).count() == 2 * 5
