"""Tests for schema validation, code dictionary parsing and the checkpoint directory."""

import logging
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal
from tests.sample_data import ten_patients, write_tables
from wardline.plans import cohort, diagnoses, run_all, scores
from wardline.sources.dictionaries import (
    parse_dictionary_entries,
    find_malformed_dictionaries,
)
from wardline.sources.schemas import SCHEMAS, SchemaError, conform_to_schema
from wardline.sources.warehouse import BUILT_IN_WEIGHTS_KEY, Warehouse
from wardline.sources.workspace import get_checkpoint_dir

UNIT_SCHEMA_TEMPLATE = (
    "centre string, unit_code {}, unit_name string, unit_group string"
)


def test_integer_unit_codes_are_cast_to_string(frame):
    assert (
        conform_to_schema(
            frame([("a", 101, "x", "y")], UNIT_SCHEMA_TEMPLATE.format("bigint")),
            "unit_mapping",
        )
        .first()
        .unit_code
        == "101"
    )


def test_schema_error_reports_incompatible_type(frame):
    with pytest.raises(
        SchemaError, match="unit_mapping: column unit_code is double, not string"
    ):
        conform_to_schema(
            frame([], UNIT_SCHEMA_TEMPLATE.format("double")), "unit_mapping"
        )


def test_source_column_aliases_and_extra_columns_are_accepted(spark, awkward_dir):
    mentions = Warehouse(spark, awkward_dir)["traitement"]
    source = mentions.withColumnRenamed(
        "frequency_duration", "frequency/duration"
    ).selectExpr("*", "1 AS extra")
    assert (
        Warehouse(spark, traitement=source)["traitement"].columns
        == SCHEMAS["traitement"].names
    )


def test_dates_and_timestamps_are_cast_to_schema_types(spark, awkward_dir):
    updates = Warehouse(spark, awkward_dir)["patient_update"].drop(
        "extracted_at", "birth_date"
    )
    swapped_type_exprs = (
        "DATE '2025-01-02' AS extracted_at",
        "TIMESTAMP_NTZ '1950-03-04 23:00' AS birth_date",
    )
    row = conform_to_schema(
        updates.selectExpr("*", *swapped_type_exprs), "patient_update"
    ).first()
    assert (row.extracted_at, row.birth_date) == (
        datetime(2025, 1, 2),
        date(1950, 3, 4),
    )


@pytest.mark.parametrize("job", [cohort.patient_table, run_all.study_run_all])
def test_missing_column_fails_job_before_writing_output(spark, tmp_path, job):
    data_dir = write_tables(tmp_path / "in", ten_patients())
    file = Path(data_dir, "traitement.parquet", "part-0.parquet")
    pq.write_table(pq.read_table(file).drop_columns("code_atc"), file)
    with pytest.raises(SchemaError, match="traitement: column code_atc is missing"):
        job(spark, data_dir, output_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_built_in_weights_are_used_only_when_enabled(spark, tmp_path, configure):
    data_dir = write_tables(
        tmp_path,
        {name: rows for name, rows in ten_patients().items() if name != "charlson_map"},
    )
    with pytest.raises(SchemaError, match="table charlson_map is missing"):
        scores.charlson_index(spark, data_dir)
    configure(BUILT_IN_WEIGHTS_KEY, "true")
    assert (
        sum(
            row.charlson_score
            for row in cohort.patient_table(spark, data_dir).collect()
        )
        == 8
    )


def test_parses_only_valid_json_with_expected_structure(frame):
    # Synthetic inputs, each deliberately malformed in a different way.
    malformed = [
        "",
        "null",
        '[{"A": {"I1": "x"}}]',
        '{"A": {"I1": "x"}} trailing',
        '{"A": {"I1": "x"},}',
        "{'A': {'I1': 'x'}}",
        '{"A": {"I1": "x"}, "B": null}',
        '{"A": {"I1": "x", "I2": 2}}',
        '{"A": {"I1": {"deep": "x"}}}',
        '{"A": {"I1": "line\nbreak"}}',
        '{"A": {"I1": "\\x"}}',
        '{"A": {"I1": "x"}, "B": {"I',
    ]
    valid = {
        "empty": " {} ",
        "escapes": '{"\\u00c9 \\"a\\"": {"": "\\\\", " i1.0": "\\ud83d\\ude00"}}\n',
        "repeats": '{"A": {"I1": "x"}, "B": {"I2": "x"}, "A": {"I3": "old", "I3": "new"}, "B": {}}',
    }
    dictionaries = frame(
        [*zip(malformed, malformed), *valid.items()], SCHEMAS["code_dictionary"]
    )
    assert_rows_equal(
        find_malformed_dictionaries(dictionaries), [(text,) for text in malformed]
    )
    assert_rows_equal(
        parse_dictionary_entries(dictionaries),
        [
            ("escapes", 'É "a"', "", "\\"),
            ("escapes", 'É "a"', " i1.0", "\U0001f600"),
            ("repeats", "A", "I3", "new"),
        ],
    )


def test_large_dictionary_is_fully_parsed(frame):
    codes = ", ".join(f'"X{i}": "label"' for i in range(50_000))
    dictionaries = frame(
        [("large", '{"A": {' + codes + "}}")], SCHEMAS["code_dictionary"]
    )
    assert parse_dictionary_entries(dictionaries).count() == 50_000


def test_loads_dictionary_files_and_skips_malformed_ones(spark, tmp_path, caplog):
    (tmp_path / "heart + lung.json").write_text(
        '\ufeff{"Cœur": {"I50": "Défaillance"}}', encoding="utf-8"
    )
    (tmp_path / "draft.json").write_text('{"Cœur": ', encoding="utf-8")
    with caplog.at_level(logging.WARNING):
        entries = diagnoses.load_code_dictionary(spark, None, dictionary=str(tmp_path))
    assert_rows_equal(entries, [("heart + lung", "Cœur", "I50", "Défaillance")])
    assert "'draft' is skipped" in caplog.text


def test_unreadable_dictionaries_are_listed(spark, awkward_dir):
    assert_rows_equal(
        diagnoses.unreadable_dictionaries(spark, awkward_dir), [("cut_off",)]
    )


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared")
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_session(master, None))


def test_local_mode_falls_back_to_temporary_checkpoint_dir():
    assert Path(get_checkpoint_dir(make_mock_session("local[2]", None))).is_dir()
