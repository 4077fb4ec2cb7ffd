"""Test KeyedTable replace and upsert operations, including recovery from interrupted writes."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal
from wardline.sources import results
from wardline.sources.files import StoragePath
from wardline.sources.keyed_table import KeyedTable

SCHEMA = "value string, id int"
INITIAL_VALUES = dict.fromkeys(range(40), "old")


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a factory that opens a fresh table instance to simulate a new run."""
    return lambda: KeyedTable(spark, str(tmp_path / "table"), ["id"])


@pytest.fixture
def rows(frame):
    return lambda values: frame(zip(values.values(), values), SCHEMA)


def assert_parquet_contents(tmp_path, expected: dict) -> None:
    assert_rows_equal(
        zip(*pq.read_table(tmp_path / "table").to_pydict().values()),
        zip(expected.values(), expected),
    )


def list_part_files(directory) -> set[str]:
    return {path.name for path in directory.rglob("part-*")}


def test_reading_unsaved_table_raises(open_table):
    assert open_table().is_new() and not open_table().exists()
    with pytest.raises(FileNotFoundError):
        open_table().read()


def test_replace_can_read_from_target_table(open_table, rows):
    table = open_table().replace(rows({1: "a"}), note={"first": True})
    table.replace(table.read().withColumn("id", col("id") + 1))
    assert_rows_equal(table.read(), [("a", 2)])
    assert table.note == {}


@pytest.mark.parametrize("write", [KeyedTable.replace, KeyedTable.upsert])
def test_failed_write_preserves_existing_data(spark, open_table, rows, tmp_path, write):
    open_table().replace(rows(INITIAL_VALUES))
    files_before = list_part_files(tmp_path)
    with pytest.raises(PySparkException):
        write(
            open_table(),
            spark.range(3).selectExpr(
                "if(id = 2, raise_error('lost'), 'b') AS value", "int(id)"
            ),
        )
    assert_parquet_contents(tmp_path, INITIAL_VALUES)
    assert open_table().exists() and list_part_files(tmp_path) == files_before


def test_upserts_and_deletes(open_table, rows, tmp_path, configure):
    expected = {1: "a", 2: "b", 3: "c"}
    table = open_table().replace(rows(expected), {"kept": True})
    configure("spark.sql.shuffle.partitions", "3")
    delete_all = dict.fromkeys(range(9), "gone")
    for changes in (
        {1: "x", 4: None},
        {1: "gone", 2: "gone"},
        {1: "back"},
        {},
        delete_all,
        {7: "z"},
    ):
        table.upsert(
            rows(changes).filter("NOT value <=> 'gone'"),
            rows(changes).filter("value = 'gone'"),
        )
        expected = {
            key: value for key, value in (expected | changes).items() if value != "gone"
        }
        assert_parquet_contents(tmp_path, expected)
    assert open_table().note == {"kept": True}


def test_single_key_reads_and_rewrites_one_bucket(open_table, rows, tmp_path):
    open_table().replace(rows(INITIAL_VALUES))
    files_before = list_part_files(tmp_path)
    assert (
        len(files_before) == 8
        and len(open_table().read_around(rows({5: "new"})).inputFiles()) == 1
    )
    open_table().upsert(rows({5: "new"}))
    assert (
        len(list_part_files(tmp_path / "table") - files_before)
        == len(list_part_files(tmp_path / "_replaced"))
        == 1
    )


def test_skewed_leading_key_is_distributed_across_buckets(spark, tmp_path):
    visits_df = spark.range(800).selectExpr("'catch-all' AS patient_id", "id")
    table = KeyedTable(spark, str(tmp_path / "visits"), visits_df.columns).replace(
        visits_df
    )
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.glob("visits/part-*"))
        < 150
    )
    assert table.read_around(visits_df.select("patient_id")).count() == 800


def test_writer_deletes_only_its_own_files(open_table, rows, tmp_path):
    open_table().replace(rows(INITIAL_VALUES))
    table = open_table()
    other_run_files = list_part_files(tmp_path)
    for value in "abc":
        table.upsert(rows({5: value, 6: value}))
    assert list_part_files(tmp_path) == other_run_files | list_part_files(
        tmp_path / "table"
    )
    table.replace(rows(INITIAL_VALUES))
    open_table().upsert(rows({5: "another run's"}))
    other_run_files = list_part_files(tmp_path)
    table.replace(rows({}))
    assert list_part_files(tmp_path) >= other_run_files


@pytest.mark.parametrize(
    ("write", "n_moves"), [(KeyedTable.replace, 2), (KeyedTable.upsert, 5)]
)
def test_swap_rolls_back_on_error_and_completes_after_crash(
    open_table, rows, tmp_path, write, n_moves
):
    move_to = StoragePath.move_to
    move_all = results.move_all
    for fail_at in range(n_moves):

        def move_all_with_error(moves):
            side_effects = iter(
                [move_to] * fail_at + [lambda *_: 1 / 0] + [move_to] * fail_at
            )
            with patch.object(
                StoragePath, "move_to", lambda *paths: next(side_effects)(*paths)
            ):
                move_all(moves)

        def move_all_with_crash(moves):
            for _, move in zip(range(fail_at), moves):
                move_to(*move)
            raise SystemExit

        open_table().replace(rows(INITIAL_VALUES))
        with patch.object(results, "move_all", move_all_with_error), pytest.raises(
            ZeroDivisionError
        ):
            write(open_table(), rows({5: "new"}))
        assert_parquet_contents(tmp_path, INITIAL_VALUES)
        with patch.object(results, "move_all", move_all_with_crash), pytest.raises(
            SystemExit
        ):
            open_table()
        assert open_table().exists()
        assert_parquet_contents(
            tmp_path,
            {5: "new"} if write is KeyedTable.replace else INITIAL_VALUES | {5: "new"},
        )


def test_corrupt_table_is_not_treated_as_new(open_table, rows, tmp_path):
    open_table().replace(rows(INITIAL_VALUES))
    next((tmp_path / "table").glob("part-*")).unlink()
    with pytest.raises(FileNotFoundError):
        open_table().upsert(rows({5: "new"}))
