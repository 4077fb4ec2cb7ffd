"""Frequent itemset mining on diagnoses, using pattern growth over projected databases (Han et al., 2000).

Each row represents the patients who share a pattern and the same candidate extensions (the `later` stems). Each
pass counts the patterns that are one stem longer and prunes the infrequent extensions. Counts are partially
aggregated before the shuffle and identical rows are merged, so a very common stem does not cause skew.

Patterns are extended with the rarest stems first. These have few frequent extensions, so most rows are pruned early,
and the remaining common stems produce identical rows that can be merged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    col,
    collect_list,
    explode,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from wardline.operators.joins import lookup_join, materialized_lookup_join
from wardline.sources.workspace import materialize


def _sum_counts(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("patients").alias("patients"), F.sum("events").alias("events")
    )


def _find_frequent_extensions(projected: DataFrame, min_support: int) -> DataFrame:
    """Return the (`pattern`, `stem`) extensions that occur in at least `min_support` patients."""
    counts = _sum_counts(
        projected.withColumn("stem", explode("later")), "pattern", "stem"
    )
    return materialize(counts.filter(col("patients") >= min_support))


def _project_rows(projected: DataFrame, extensions: DataFrame) -> DataFrame:
    """Build the projected databases for the patterns that are one stem longer."""
    rarest_first = sort_array(collect_list(struct("patients", "stem")))["stem"]
    frequent_stems = (
        extensions.filter("stem IS NOT NULL")
        .groupBy("pattern")
        .agg(rarest_first.alias("frequent"))
    )
    pruned = materialized_lookup_join(
        projected, frequent_stems.filter("size(frequent) > 1"), ["pattern"], "inner"
    )
    pruned = pruned.withColumn("later", array_intersect("frequent", "later"))
    exploded = pruned.select("*", posexplode("later").alias("place", "stem")).filter(
        "place + 1 < size(later)"
    )
    prefix = array_append("pattern", col("stem"))
    suffix = expr("slice(later, place + 2, size(later))")
    return materialize(
        _sum_counts(exploded, prefix.alias("pattern"), suffix.alias("later"))
    )


def frequent_patterns(
    patients: DataFrame, stems: Column, min_patients: int, support_divisor: int
) -> DataFrame:
    """Find all sets of two or more `stems` present in at least `min_patients` and 1 / `support_divisor` of patients.

    Returns the sorted `stems`, `stem_count`, the support count as `patients`, their `events`, and `lift`: the ratio
    of observed support to the support expected if the stems were independent.
    """
    root_columns = array().cast("array<string>").alias("pattern"), sort_array(
        array_distinct(stems)
    ).alias("later")
    projected = materialize(
        _sum_counts(
            patients.withColumns({"patients": lit(1), "events": col("event")}),
            *root_columns,
        )
    )
    n = projected.select(F.sum("patients")).first()[0] or 1
    min_support = max(min_patients, -(-n // support_divisor))
    levels = [_find_frequent_extensions(projected, min_support)]
    while not levels[-1].isEmpty():
        projected = _project_rows(projected, levels[-1])
        levels.append(_find_frequent_extensions(projected, min_support))

    sorted_stems = sort_array(array_append("pattern", col("stem")))
    itemsets = reduce(DataFrame.union, levels).select(
        sorted_stems.alias("stems"), "patients", "events"
    )
    items = itemsets.filter("size(stems) > 1").withColumn("stem", explode("stems"))
    with_shares = lookup_join(
        items,
        levels[0].selectExpr("stem", f"patients / {n} AS share"),
        ["stem"],
        "inner",
    )
    expected_support = aggregate(
        sort_array(collect_list("share")), lit(float(n)), lambda acc, x: acc * x
    )
    with_lift = with_shares.groupBy(*itemsets.columns).agg(
        (col("patients") / expected_support).alias("lift")
    )
    return with_lift.select(
        "stems", size("stems").alias("stem_count"), "patients", "events", "lift"
    )
