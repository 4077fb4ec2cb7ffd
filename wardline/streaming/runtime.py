"""Run streaming queries and write their micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from wardline.sources.files import StoragePath
from wardline.sources.keyed_table import KeyedTable
from wardline.sources.literals import literal_frame
from wardline.sources.results import ResultTable
from wardline.sources.workspace import (
    materialize,
    resolve_output_dir,
    get_state_partition_count,
)

# State is never evicted, so use RocksDB to keep it on disk rather than on the executor heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A streaming query retains the configs it started with."""
    defaults = _STATE_STORE_DEFAULTS | {
        "spark.sql.shuffle.partitions": str(get_state_partition_count(spark))
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class Feed:
    """Manages a streaming query's result table and a sibling directory with its state tables and checkpoint.

    By default a run processes all available files and stops. If `every` is set to a trigger interval,
    it keeps running. Later runs with the same output directory resume from the checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output_dir: str | None,
        every: str | None = None,
    ):
        self._spark = spark
        self._folder = f"{resolve_output_dir(spark, output_dir)}/{name}"
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    @cached_property
    def result(self) -> ResultTable:
        """The result table, for outputs small enough to overwrite in every micro-batch."""
        return ResultTable(self._spark, self._folder)

    def keyed_result(self, keys: Sequence[str], name: str | None = None) -> KeyedTable:
        """Return the result table for upserts, or a secondary output table if `name` is given."""
        return KeyedTable(
            self._spark, f"{self._folder}_tables/{name}" if name else self._folder, keys
        )

    def state(self, name: str, keys: Sequence[str]) -> KeyedTable:
        """Return a table that mirrors the rows emitted from Spark's keyed state and supports lookups by patient."""
        return KeyedTable(self._spark, f"{self._folder}_state/{name}", keys)

    def counts(self) -> ResultTable:
        """Return the small state table of running counts."""
        return ResultTable(self._spark, f"{self._folder}_state/counts").finish_swap()

    def keep_rules(self, digest: str) -> None:
        """Record the rules digest on the first run; raise ValueError if existing state was built with different rules."""
        digest_path = StoragePath(self._spark, f"{self._folder}_state/rules")
        if not digest_path.exists():
            digest_path.create_text(digest)
        elif digest_path.read_text() != digest:
            raise ValueError(
                f"{self._folder} was begun with other code sets and weights; choose another folder"
            )

    def maintain(
        self,
        stream: DataFrame,
        merge_fn: Callable[[DataFrame, int], object],
        result: ResultTable,
    ) -> DataFrame:
        """Call `merge_fn` with each micro-batch and its ID to update `result`. A failed batch is replayed on restart."""
        self._run(
            stream.writeStream.outputMode("update").foreachBatch(
                lambda df, batch_id: merge_fn(materialize(df), batch_id)
            )
        )
        if not result.exists():
            merge_fn(literal_frame(self._spark, [], stream.schema), -1)
        return result.read()

    def upsert(self, aggregate: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert the updated rows of a streaming aggregation into the result table."""
        result = self.keyed_result(keys)
        return self.maintain(
            aggregate, lambda batch_df, _: result.upsert(batch_df), result
        )

    def append(self, stream: DataFrame) -> DataFrame:
        """Append rows with exactly-once semantics using Spark's built-in Parquet sink."""
        self._run(stream.writeStream.format("parquet").option("path", self._folder))
        return self._spark.read.schema(stream.schema).parquet(self._folder)

    def _run(self, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self._folder}_state/progress"
        ).trigger(**self._trigger)
        with _apply_state_store_defaults(self._spark):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
