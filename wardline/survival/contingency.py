"""Group-by-outcome contingency tables and the chi-square test of independence."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    grouping,
    lit,
    size,
    when,
)

from wardline.functions.flags import recode
from wardline.functions.numbers import chi_square_p_value, percent
from wardline.operators.joins import with_all_levels
from wardline.survival.curves import exit_count

TOTAL_LABEL = "Total"


def outcomes_by_group(
    events: DataFrame, group_col: str, labels: Mapping[int, str]
) -> DataFrame:
    """Compute death, survivor and patient counts and `mortality_pct` for each labelled group and overall."""
    strata = array(recode(col(group_col), labels), lit(TOTAL_LABEL))
    counts = (
        events.withColumn("stratum", explode(strata))
        .groupBy("stratum")
        .agg(
            F.sum("events").alias("events"),
            F.sum("censored").alias("censored"),
            F.sum(exit_count()).alias("patients"),
        )
    )
    table = with_all_levels(counts, stratum=[*labels.values(), TOTAL_LABEL])
    return table.withColumn("mortality_pct", percent("events", "patients"))


def vital_status_crosstab(events: DataFrame, group_col: str) -> DataFrame:
    """Count `alive` and `dead` patients for each non-null `level` of `group_col`, with row and column totals."""
    level = when(grouping(group_col) == 1, TOTAL_LABEL).otherwise(
        col(group_col).cast("string")
    )
    counts = (
        F.sum("censored").alias("alive"),
        F.sum("events").alias("dead"),
        F.sum(exit_count()).alias("total"),
    )
    return (
        events.dropna(subset=[group_col])
        .rollup(group_col)
        .agg(level.alias("level"), *counts)
        .drop(group_col)
    )


def build_contingency_table(events: DataFrame, group_col: str) -> DataFrame:
    """Return the `observed` patient count per group and `event` value, including zero-count cells."""
    totals = events.groupBy(group_col).agg(
        F.sum("events").alias("events"), F.sum("censored").alias("censored")
    )
    return totals.selectExpr(
        group_col, "stack(2, 0, censored, 1, events) AS (event, observed)"
    )


def independence_test(
    cells: DataFrame, row_var: str, column_var: str, correction: bool = True
) -> DataFrame:
    """Add `expected` counts and the chi-square test result to each cell of a complete table of `observed` counts.

    Levels with a zero marginal total are dropped. If `correction` is set, Yates's continuity correction is
    applied when there is one degree of freedom. With zero degrees of freedom, the statistic is 0.
    """
    global_window = Window.partitionBy()
    margins = cells.withColumns(
        {
            "row_total": F.sum("observed").over(Window.partitionBy(row_var)),
            "column_total": F.sum("observed").over(Window.partitionBy(column_var)),
        }
    ).filter("row_total > 0 AND column_total > 0")
    num_rows, num_columns = (
        size(collect_set(name).over(global_window)) for name in (row_var, column_var)
    )
    expected = (
        col("row_total").cast("double")
        * col("column_total")
        / F.sum("observed").over(global_window)
    )
    deviation_sql = f"greatest(abs(observed - expected) - if(dof = 1 AND {correction}, 0.5D, 0D), 0D)"
    statistic = expr(f"sum(if(dof > 0, pow({deviation_sql}, 2) / expected, 0D))").over(
        global_window
    )
    return (
        margins.withColumns(
            {"expected": expected, "dof": (num_rows - 1) * (num_columns - 1)}
        )
        .select(
            row_var,
            column_var,
            "observed",
            "expected",
            statistic.alias("statistic"),
            "dof",
        )
        .withColumn("p_value", chi_square_p_value(col("statistic"), col("dof")))
    )
