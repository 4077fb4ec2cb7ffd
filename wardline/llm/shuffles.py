"""Skew-resistant joins and aggregations for data with hot keys."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from wardline.sources.workspace import materialize, resolve_output_dir

# Broadcast threshold, measured as serialized JSON size. Larger tables use a shuffle join.
BROADCAST_BYTES = 32 << 20
# Running totals are computed in chunks ("runs") of 4,096 consecutive positions.
RUN_BITS = 12
# Small row groups limit memory use in tasks that read and write text columns.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 32 << 20}


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_salt(rows: DataFrame, spread: Column) -> DataFrame:
    return rows.withColumn(
        "salt", pmod(xxhash64(spread), lit(get_shuffle_partitions(rows))).cast("int")
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, spread: Column, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with few rows per key (inner, left or semi), salting the join key by hashing `spread`.

    Lookup rows are replicated only for the salts that occur: once for a rare key and once per task for a hot key.
    """
    salted_df = _with_salt(rows, spread)
    replicated_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "salt"], how).drop("salt")


def with_group_aggregate(
    rows: DataFrame,
    key: str,
    name: str,
    aggregate: Callable[[Column], Column],
    value: Column,
    spread: Column,
) -> DataFrame:
    """Add the per-key min, max or sum of `value` to each row, using salting to split large groups across tasks."""
    salted_df = _with_salt(rows, spread)
    partials_df = salted_df.groupBy(key, "salt").agg(aggregate(value).alias(name))
    totals_df = partials_df.withColumn(
        name, aggregate(col(name)).over(Window.partitionBy(key))
    )
    return salted_df.join(totals_df, [key, "salt"]).drop("salt")


def with_preceding_totals(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column] = F.sum,
    combine: Callable[[Column, Column], Column] = operator.add,
) -> DataFrame:
    """Add a per-key running total for each of `values`, excluding the current row. A key's first row gets 0.

    Rows are chunked by the first `order_by` column, an integer, so only a key's chunk totals go to a single task.
    """
    chunked_df = rows.withColumn(
        "run", shiftright(col(order_by[0]).cast("long"), RUN_BITS)
    )
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    key_window = preceding_frame.partitionBy(key).orderBy("run")
    chunk_window = preceding_frame.partitionBy(key, "run").orderBy(*order_by)
    chunk_totals_df = chunked_df.groupBy(key, "run").agg(
        *(aggregate(value).alias(name) for name, value in values.items())
    )
    offsets_df = chunk_totals_df.withColumns(
        {name: aggregate(col(name)).over(key_window) for name in values}
    ).dropna()
    running_totals = {
        name: combine(
            coalesce(name, lit(0)),
            coalesce(aggregate(value).over(chunk_window), lit(0)),
        )
        for name, value in values.items()
    }
    return (
        chunked_df.join(offsets_df, [key, "run"], "left")
        .withColumns(running_totals)
        .drop("run")
    )


class Lookup:
    """A materialized lookup table that is broadcast in joins only if its size is within `broadcast_bytes`."""

    def __init__(self, rows: DataFrame, broadcast_bytes: int = BROADCAST_BYTES):
        self.rows = materialize(rows)
        (size_bytes,) = self.rows.select(
            F.sum(octet_length(to_json(struct("*"))))
        ).first()
        self.is_small = (size_bytes or 0) <= broadcast_bytes

    @property
    def side(self) -> DataFrame:
        """The table, with a broadcast hint if small, for use as the right side of a join without key skew."""
        return broadcast(self.rows) if self.is_small else self.rows

    def join(
        self, rows: DataFrame, key: str, spread: Column, how: str = "inner"
    ) -> DataFrame:
        """Join possibly skewed `rows` to the table, using a broadcast join if it is small and `salted_join` if not."""
        return (
            rows.join(self.side, key, how)
            if self.is_small
            else salted_join(rows, self.rows, key, spread, how)
        )


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a new Parquet table in the shared directory. Unlike a checkpoint, it allows column pruning."""
    path = resolve_output_dir(rows.sparkSession, None)
    rows.write.options(**PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
