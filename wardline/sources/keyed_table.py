"""Hash-bucketed tables for batch and streaming upserts, stored as one plain Parquet file per bucket.

An upsert is an anti-join and a union over the affected buckets, and rewrites only their files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from wardline.functions.flags import quoted
from wardline.sources.files import StoragePath
from wardline.sources.results import ResultTable
from wardline.sources.workspace import get_state_partition_count

ROWS_PER_PAGE = 2_000


def _files(directory: StoragePath) -> dict[str, int]:
    """Map each part file name to its bucket ID. Spark names these files `part-<partition ID>-...`."""
    return {
        name: int(name.split("-")[1])
        for name in directory.names()
        if name.startswith("part-")
    }


class KeyedTable(ResultTable):
    """Writer-side handle to a result table with unique, non-null `keys`.

    Rows are bucketed on all key columns, so even a placeholder patient with many hospitalisations causes no skew.
    The bucket count comes from `get_state_partition_count` and is fixed until the table is next replaced.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.finish_swap()

    def is_new(self) -> bool:
        """Return whether the directory is missing or empty. A corrupt table is never treated as new or empty."""
        return not any(self._folder.names())

    def replace(self, rows: DataFrame, note: Mapping | None = None) -> KeyedTable:
        """Overwrite the entire table with `rows`."""
        num_buckets = get_state_partition_count(self.spark)
        return self._replace(
            self._writer(rows, num_buckets), rows.schema, note, buckets=num_buckets
        )

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read only the buckets that the keys in `rows` hash to, or the full table if `rows` lacks a key column."""
        if not set(self.keys) <= set(rows.columns):
            return self.read()
        return self._read_files(self._files_of(self._buckets_of(rows)))

    def upsert(
        self,
        rows: DataFrame,
        deletes_df: DataFrame | None = None,
        note: Mapping | None = None,
    ) -> KeyedTable:
        """Upsert `rows` by key, and delete the keys in `deletes_df` that are not in `rows`.

        The first upsert creates the table. Later ones evaluate their inputs several times, so materialize them first.
        """
        if self.finish_swap().is_new():
            return self.replace(rows, note)
        keys_df = (
            rows.select(*self.keys)
            if deletes_df is None
            else rows.select(*self.keys).union(deletes_df.select(*self.keys))
        )
        if affected_buckets := self._buckets_of(keys_df):
            manifest = self._required_record()
            replaced_files = self._files_of(affected_buckets)
            existing_df = self._read_files(replaced_files)
            merged_df = (
                existing_df.join(keys_df, self.keys, "left_anti")
                .unionByName(rows)
                .select(*map(quoted, existing_df.columns))
            )
            with self._draft(self._writer(merged_df, manifest["buckets"])) as temp_dir:
                # Spark writes a file for the first partition even when it is empty.
                for name in (
                    name
                    for name, bucket_id in _files(temp_dir).items()
                    if bucket_id not in affected_buckets
                ):
                    (temp_dir / name).remove()
                num_parts = (
                    manifest["parts"] - len(replaced_files) + temp_dir.count_visible()
                )
                self._commit(
                    temp_dir,
                    manifest
                    | {"parts": num_parts, "note": dict(note or manifest["note"])},
                    replaced_files,
                )
        return self

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self.keys), lit(num_buckets)).cast("int")

    def _buckets_of(self, rows: DataFrame) -> set[int]:
        return set(
            rows.select(
                collect_set(self._bucket(self._required_record()["buckets"]))
            ).first()[0]
        )

    def _files_of(self, bucket_ids: set[int]) -> list[str]:
        return [
            name
            for name, bucket_id in _files(self._folder).items()
            if bucket_id in bucket_ids
        ]

    def _read_files(self, file_names: Sequence[str]) -> DataFrame:
        return (
            self._read(*(f"{self.path}/{name}" for name in file_names))
            if file_names
            else self.read().limit(0)
        )

    def _writer(self, rows: DataFrame, num_buckets: int) -> DataFrameWriter:
        """Build a bucketed writer. Bloom filters and small sorted pages enable data skipping on the first key."""
        parquet_options = {
            f"parquet.bloom.filter.enabled#{self.keys[0]}": True,
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.page.row.count.limit": ROWS_PER_PAGE,
        }
        bucketed_df = rows.repartitionById(num_buckets, self._bucket(num_buckets))
        return bucketed_df.sortWithinPartitions(self.keys[0]).write.options(
            **parquet_options
        )
