"""Global running totals and row numbers, without shuffling the table into a single partition."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    row_number,
    spark_partition_id,
)

from wardline.sources.workspace import materialize


def _with_running_aggregate(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Range-partition by `order`, accumulate within each partition, and combine with preceding partitions' totals."""
    # Break ties by input partition, so that even a long run of duplicates spans several ranges.
    repartitioned = df.withColumn("_range", spark_partition_id()).repartitionByRange(
        *order, "_range"
    )
    # Range boundaries are resampled on each evaluation; the checkpoint fixes them for both uses below.
    ranged = materialize(repartitioned.withColumn("_range", spark_partition_id()))
    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        ranged.groupBy("_range")
        .agg(aggregate(value).alias("_total"))
        .select(
            "_range", aggregate(col("_total")).over(preceding_window).alias("_carried")
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_range = aggregate(value).over(running_window)
    return ranged.join(offsets, "_range").select(
        combine(within_range, col("_carried")).alias(name), *df.columns
    )


def with_running_total(
    df: DataFrame, order: Sequence[Column | str], name: str, value: Column
) -> DataFrame:
    """Add the running sum of `value` in the given order, including the current row, as the first column."""
    return _with_running_aggregate(
        df,
        order,
        name,
        value,
        F.sum,
        lambda total, offset: total + coalesce(offset, lit(0)),
    )


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number the rows from 1 in the given order, as a new first column of type bigint."""
    return with_running_total(df, order, name, lit(1))


def with_running_minimum(
    df: DataFrame, order: Sequence[Column | str], name: str, value: Column
) -> DataFrame:
    """Add the running minimum of `value` in the given order as the first column."""
    return _with_running_aggregate(df, order, name, value, F.min, least)


def top_n_rows(df: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the first `count` rows in the given order, numbered in a new first column `row_no`."""
    return (
        df.orderBy(*order)
        .limit(count)
        .select(row_number().over(Window.orderBy(*order)).alias("row_no"), "*")
    )
