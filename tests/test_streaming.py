"""Tests that each streaming job's final output matches its batch equivalent."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, assert_rows_equal, run_sql
from tests.interruption import stopped_while_saving
from tests.sample_data import generate_edge_case_tables, ten_patients, write_tables
from wardline.catalog import JOBS
from wardline.statements import build_query

# Maps each streaming job to its streaming source tables and the name of the SQL query for its expected output.
STREAMS = {
    "stream_hospitalizations": (["stay"], "collapse_stays"),
    "stream_diagnoses": (["document_data"], "extract_diagnoses"),
    "stream_patient_treatments": (["traitement"], "patient_treatments"),
    "stream_patient_comorbidities": (
        ["stay", "document_data"],
        "patient_comorbidities",
    ),
    "stream_monthly_inclusions": (["stay"], "monthly_inclusions"),
    "stream_icu_occupancy": (["stay"], "icu_occupancy"),
    "stream_survival_refresh": (["patient_update"], "updated_survival_by_icu"),
    "stream_patient_table": (
        ["stay", "document_data", "traitement", "patient_update"],
        "updated_patient_table",
    ),
}
EXTRA_TABLES = {
    "stream_patient_table": [
        "collapse_stays",
        "patient_treatments",
        "patient_comorbidities",
    ]
}


@pytest.mark.parametrize("name", STREAMS)
def test_output_is_unaffected_by_batching_duplicates_and_restarts(
    spark, tmp_path, configure, name
):
    configure("spark.sql.shuffle.partitions", "2")
    (sources, query_name), tables = STREAMS[name], generate_edge_case_tables()
    data_dir = write_tables(
        tmp_path / "in",
        {table: rows for table, rows in tables.items() if table not in sources},
    )
    for table in sources:
        (tmp_path / "in" / f"{table}.parquet").mkdir()

    def write_batch(part: int) -> None:
        write_tables(
            tmp_path / "in",
            {table: tables[table][part % 3 :: 3] for table in sources},
            part,
        )

    def run_stream():
        return JOBS[name](
            spark, data_dir, output_dir=str(tmp_path / "out"), files_per_batch=1
        )

    assert run_stream().isEmpty() == (name != "stream_survival_refresh")
    write_batch(0)
    assert_matches_sql(run_stream(), build_query(query_name), data_dir)
    result_path, (_, first_batch_rows) = str(tmp_path / "out" / name), run_sql(
        build_query(query_name), data_dir
    )

    # Simulate a crash between writing a batch and committing it to the checkpoint, so the batch is replayed.
    for commit_file in (
        tmp_path / "out" / f"{name}_state" / "progress" / "commits"
    ).iterdir():
        commit_file.unlink()
    write_batch(1)
    write_batch(2)
    if name != "stream_diagnoses":
        # Interrupt streams that maintain counts after the counts are updated but before the cohort is saved.
        maintains_counts = name in (
            "stream_monthly_inclusions",
            "stream_survival_refresh",
        )
        with stopped_while_saving("cohort" if maintains_counts else name):
            run_stream()
        assert_rows_equal(
            zip(*pq.read_table(result_path).to_pydict().values()), first_batch_rows
        )
    write_batch(3)
    assert_matches_sql(run_stream(), build_query(query_name), data_dir)
    assert_matches_sql(
        spark.read.parquet(result_path), build_query(query_name), data_dir
    )
    for table in EXTRA_TABLES.get(name, ()):
        assert_matches_sql(
            spark.read.parquet(f"{result_path}_tables/{table}"),
            build_query(table),
            data_dir,
        )


def test_accepts_single_file_source_table(spark, small_dir):
    assert_matches_sql(
        JOBS["stream_hospitalizations"](spark, small_dir),
        build_query("collapse_stays"),
        small_dir,
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    "name", ["stream_hospitalizations", "stream_monthly_inclusions"]
)
def test_accepts_integer_unit_codes(spark, ten_patients_dir, tmp_path, configure, name):
    configure("spark.sql.shuffle.partitions", "2")
    data_dir = write_tables(tmp_path, ten_patients())
    file = tmp_path / "stay.parquet" / "part-0.parquet"
    stays = pq.read_table(file)
    integer_codes = stays["unit_code"].cast(pa.int64())
    pq.write_table(
        stays.drop_columns("unit_code").append_column("unit_code", integer_codes), file
    )
    assert_matches_sql(
        JOBS[name](spark, data_dir), build_query(STREAMS[name][1]), ten_patients_dir
    )


def test_streaming_patient_table_applies_late_rows_from_multiple_sources(
    spark, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", "2")
    data_dir = write_tables(tmp_path / "in", ten_patients() | {"patient_update": []})
    output = str(tmp_path / "out")
    columns = (
        "patient_id",
        "hosp_id",
        "heart_failure",
        "charlson_score",
        "beta_blocker",
        "death_flag",
    )
    before = set(
        JOBS["stream_patient_table"](spark, data_dir, output_dir=output)
        .select(*columns)
        .collect()
    )
    late_rows = {
        "stay": [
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
        ],
        "traitement": [{"patient_id": "P008", "code_atc": "C07AB07"}],
        "patient_update": [
            {"update_id": 1, "extracted_at": datetime(2025, 1, 1), "patient_id": "P008"}
        ],
    }
    write_tables(tmp_path / "in", late_rows, part=1)
    after = set(
        JOBS["stream_patient_table"](spark, data_dir, output_dir=output)
        .select(*columns)
        .collect()
    )
    assert {row.patient_id for row in before - after} == {"P003", "P007", "P008"}
    index_changed_row, death_cleared_row = sorted(after - before)
    assert (index_changed_row[:4], death_cleared_row[4:]) == (
        ("P003", 3001, 0, 0),
        (1, 0),
    )
    assert (
        spark.read.parquet(
            f"{output}/stream_patient_table_tables/patient_comorbidities"
        ).count()
        == 9
    )

    write_tables(tmp_path / "in", {"frailty_map": []})
    with pytest.raises(ValueError, match="code sets and weights"):
        JOBS["stream_patient_table"](spark, data_dir, output_dir=output)
