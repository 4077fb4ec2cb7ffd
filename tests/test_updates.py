"""Tests for incremental patient table refreshes and patient upserts."""

from datetime import date, datetime
from unittest.mock import patch

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal, run_sql
from tests.interruption import stopped_while_saving
from tests.sample_data import generate_edge_case_tables, ten_patients, write_tables
from wardline.operators import joins
from wardline.operators.changes import compute_changes
from wardline.plans.cohort import patient_table
from wardline.plans.updates import patient_table_refresh, patient_upsert
from wardline.sources.keyed_table import KeyedTable
from wardline.statements import build_query

INCREMENTAL_TABLES = ("stay", "document_data", "traitement")


def test_refresh_matches_full_rebuild_after_interruption_or_replay(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    output = str(tmp_path / "out")
    splits = {name: len(tables[name]) * 4 // 5 for name in INCREMENTAL_TABLES}
    early_dir = write_tables(
        tmp_path / "early",
        tables | {name: tables[name][:idx] for name, idx in splits.items()},
    )
    late_dir = write_tables(
        tmp_path / "late",
        tables | {name: tables[name][idx:] for name, idx in splits.items()},
    )
    before = {
        row[0]: row for row in run_sql(build_query("patient_table"), early_dir)[1]
    }
    after = run_sql(build_query("patient_table"), awkward_dir)[1]
    actions = [
        {None: "inserted", row: "unchanged"}.get(before.get(row[0]), "updated")
        for row in after
    ]
    assert len(set(actions)) == 3

    assert_rows_equal(
        patient_table(spark, early_dir, output_dir=output), before.values()
    )
    for table in ("drugs", "hospitalizations", "patient_table"):
        with stopped_while_saving(table):
            patient_table_refresh(spark, late_dir, output_dir=output)
        assert_rows_equal(
            spark.read.parquet(f"{output}/patient_table"), before.values()
        )
    assert_rows_equal(
        patient_table_refresh(spark, late_dir, output_dir=output),
        [(*row, a) for row, a in zip(after, actions)],
    )
    assert_rows_equal(
        patient_table_refresh(spark, early_dir, output_dir=output),
        [(*row, "unchanged") for row in after],
    )
    assert_rows_equal(spark.read.parquet(f"{output}/patient_table"), after)


def test_refresh_rejects_incomplete_build(spark, ten_patients_dir, tmp_path):
    with stopped_while_saving("patient_table"):
        patient_table(spark, ten_patients_dir, output_dir=str(tmp_path))
    with pytest.raises(ValueError, match="did not finish"):
        patient_table_refresh(spark, ten_patients_dir, output_dir=str(tmp_path))


def test_refresh_clears_flags_removes_patients_and_records_new_deaths(
    spark, ten_patients_dir, tmp_path
):
    output = str(tmp_path / "out")
    tables = ten_patients()
    patient_table_refresh(spark, ten_patients_dir, output_dir=output)
    tables |= dict.fromkeys(INCREMENTAL_TABLES, [])
    tables["stay"] = [
        {
            "patient_id": "P003",
            "centre": "nantes",
            "hosp_id": 3001,
            "inclusion_flag": 1,
        },
        {
            "patient_id": "P007",
            "centre": "nantes",
            "hosp_id": 7001,
            "inclusion_flag": 2,
        },
    ]
    tables["patient"][8]["external_death_date"] = date(2022, 1, 1)
    refreshed = patient_table_refresh(
        spark, write_tables(tmp_path / "late", tables), output_dir=output
    )
    changed = refreshed.filter("merge_action != 'unchanged'")
    assert_rows_equal(
        changed.select(
            "patient_id", "hosp_id", "heart_failure", "charlson_score", "death_flag"
        ),
        [("P003", 3001, 0, 0, 1), ("P009", 9002, 0, 0, 1)],
    )
    assert refreshed.count() == 9


@pytest.mark.parametrize("job", [patient_table_refresh, patient_upsert])
def test_single_patient_batch_rewrites_one_bucket_per_table(spark, tmp_path, job):
    output = tmp_path / "out"
    tables = ten_patients() | dict.fromkeys(INCREMENTAL_TABLES, [])
    job(
        spark,
        write_tables(tmp_path / "first", ten_patients() | {"patient_update": []}),
        output_dir=str(output),
    )
    existing_files = {file.name for file in output.rglob("part-*")}
    tables["traitement"] = [{"patient_id": "P008", "code_atc": "C07AB07"}]
    tables["patient_update"] = [
        {"update_id": 1, "extracted_at": datetime(2025, 1, 1), "patient_id": "P008"}
    ]
    merged = job(spark, write_tables(tmp_path / "late", tables), output_dir=str(output))
    assert_rows_equal(
        merged.filter("merge_action != 'unchanged'").select("patient_id"), [("P008",)]
    )
    new_files = [
        file for file in output.rglob("part-*") if file.name not in existing_files
    ]
    assert (
        len(new_files)
        == len({file.parent for file in new_files})
        == 2
        < len(existing_files) / 2
    )


def test_batch_too_large_to_broadcast_avoids_extra_hot_key_scans(
    spark, awkward_dir, tmp_path, configure
):
    tables = generate_edge_case_tables()
    output = str(tmp_path / "out")
    early_dir = write_tables(
        tmp_path / "early",
        tables | {name: tables[name][::2] for name in INCREMENTAL_TABLES},
    )
    patient_table(spark, early_dir, output_dir=output)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    with patch.object(
        joins, "_hot_key_hashes", wraps=joins._hot_key_hashes
    ) as hot_key_spy:
        refreshed = patient_table_refresh(spark, awkward_dir, output_dir=output)
    scanned_files = {
        file
        for call in hot_key_spy.call_args_list
        for file in call.args[0].inputFiles()
    }
    assert not [
        file for file in scanned_files if output in file or "/patient.parquet" in file
    ]
    assert_matches_sql(
        refreshed.drop("merge_action"), build_query("patient_table"), awkward_dir
    )


@pytest.mark.parametrize("limit", ["10m", "-1"])
@pytest.mark.parametrize("ids", [["A", "A", "B", "C", "E", None], ["A"], []])
def test_changes_are_limited_to_given_patients_despite_prefilter_false_positives(
    spark, frame, tmp_path, configure, monkeypatch, limit, ids
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    monkeypatch.setattr(joins, "sift", lambda df, *_: df)
    schema = "patient_id string, score int"
    target = KeyedTable(spark, f"{tmp_path}/scores", ["patient_id"]).replace(
        frame(zip("ABCD", [1, 1, None, 1]), schema)
    )
    scores = frame(
        [("A", 2), ("A", 2), ("C", None), ("D", 2), ("E", None), ("F", 2), (None, 3)],
        schema,
    )
    changes = compute_changes(
        target, frame(zip(ids), "patient_id string"), lambda df: df.distinct(), scores
    )
    candidates = [
        ("A", ("A", 1), ("A", 2)),
        ("B", ("B", 1), None),
        ("E", None, ("E", None)),
        (None, None, (None, 3)),
    ]
    assert {tuple(row) for row in changes.collect()} == {
        change for change in candidates if change[0] in ids
    }


def test_refresh_rejects_changed_code_sets_and_weights(
    spark, ten_patients_dir, awkward_dir, tmp_path
):
    patient_table_refresh(spark, ten_patients_dir, output_dir=str(tmp_path))
    with pytest.raises(ValueError, match="code sets and weights"):
        patient_table_refresh(spark, awkward_dir, output_dir=str(tmp_path))


def test_stale_or_replayed_batch_does_not_overwrite_newer_version(
    spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    newer = [
        row
        for row in tables["patient_update"]
        if row["extracted_at"] > datetime(2025, 1, 1)
    ]
    older = [row for row in tables["patient_update"] if row not in newer]
    for batch_id, updates in enumerate([newer[::2], older, newer, older]):
        batch_dir = write_tables(
            tmp_path / str(batch_id),
            {"patient": tables["patient"], "patient_update": updates},
        )
        merged = patient_upsert(spark, batch_dir, output_dir=str(tmp_path / "out"))
    assert_matches_sql(merged, build_query("patient_upsert"), awkward_dir)
    assert_rows_equal(spark.read.parquet(str(tmp_path / "out" / "patient")), merged)
