"""The Mann-Whitney U test, computed from value counts rather than patient-level ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from wardline.functions.numbers import chi_square_p_value


def mann_whitney(counts: DataFrame, is_exposed: Column, value_col: str) -> DataFrame:
    """Compare the exposed and unexposed groups using `patients` counts per value of the low-cardinality `value_col`.

    `superiority` is the proportion of pairs in which the exposed patient has the higher value, with ties weighted 0.5.
    `z` has a tie correction but no continuity correction, and is 0 if all values are tied. All outputs are null if
    only one group is present.
    """
    patients = col("patients").cast("double")
    value_counts = counts.groupBy(value_col).agg(
        F.sum(patients).alias("tied"),
        F.sum(when(is_exposed, patients).otherwise(0)).alias("exposed"),
    )
    cumulative_counts = value_counts.withColumns(
        {
            "others_up_to": expr("sum(tied - exposed)").over(Window.orderBy(value_col)),
            "n": F.sum("tied").over(Window.partitionBy()),
        }
    )
    sums = cumulative_counts.selectExpr(
        "nullif(sum(exposed) * sum(tied - exposed), 0) AS pairs",
        "sum(exposed * (others_up_to - (tied - exposed) / 2)) AS wins",
        # Equivalent to n + 1 minus the standard tie correction, rearranged to avoid catastrophic cancellation.
        "sum(try_divide(tied * (n - tied) * (n + tied), n * (n - 1))) AS spread",
    )
    z = "CASE WHEN spread > 0 THEN (wins - pairs / 2) / sqrt(pairs * spread / 12) WHEN pairs > 0 THEN 0D END AS z"
    return sums.selectExpr("wins / pairs AS superiority", z).withColumn(
        "p_value", chi_square_p_value(col("z") ** 2, 1)
    )
