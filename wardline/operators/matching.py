"""Match exposed patients to similar controls without generating candidate pairs.

Patients are numbered by stratum, group and age, so the eligible controls for an age have consecutive row numbers. The
matching is computed from per-age counts, and each exposed patient is then joined to one control by row number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from wardline.operators.joins import lookup_join
from wardline.operators.ordering import with_row_number
from wardline.sources.workspace import materialize


def _allocate_controls(numbered: DataFrame, max_gap: int) -> DataFrame:
    """Return, per stratum and age, the `last` matched exposed row number and the `shift` to its control's row number.

    Greedily assigning the youngest available controls in ascending age order maximises the number of pairs. Each
    age's block of controls is then shifted up towards that age, as far as the blocks of older ages allow.
    """
    row_no = col("row_no")
    exposed = col("exposed")
    age_counts = numbered.groupBy("stratum", "age").agg(
        count_if(exposed).alias("wanted"),
        count_if(~exposed).alias("controls"),
        F.min(when(exposed, row_no)).alias("first"),
        F.min(when(~exposed, row_no)).alias("first_control"),
    )
    age_window = Window.partitionBy("stratum").orderBy("age")
    younger_window = age_window.rowsBetween(Window.unboundedPreceding, -1)

    def control_bound(age_offset: int) -> Column:
        running_count = F.sum("controls").over(
            age_window.rangeBetween(Window.unboundedPreceding, age_offset)
        )
        return F.min("first_control").over(Window.partitionBy("stratum")) + coalesce(
            running_count, lit(0)
        )

    def allocate(cursor: Column, age_group: Column) -> Column:
        return least(
            greatest(cursor, age_group["low"]) + age_group["wanted"], age_group["high"]
        )

    bounds = {
        "low": control_bound(-max_gap - 1),
        "ideal": control_bound(-1),
        "high": control_bound(max_gap),
    }
    next_free = aggregate(
        collect_list(struct("wanted", "low", "high")).over(younger_window),
        lit(0).cast("long"),
        allocate,
    )
    preferred_offset = expr(
        "greatest(start, least(ideal, high - pairs)) - earlier_pairs"
    )
    return (
        age_counts.withColumns(bounds)
        .filter("wanted > 0 AND high IS NOT NULL")
        .withColumn("start", greatest(next_free, "low"))
        .withColumn("pairs", expr("least(wanted, high - start)"))
        .filter("pairs > 0")
        .withColumn(
            "earlier_pairs", coalesce(F.sum("pairs").over(younger_window), lit(0))
        )
        .withColumn(
            "room",
            F.min(preferred_offset).over(
                age_window.rowsBetween(0, Window.unboundedFollowing)
            ),
        )
        .selectExpr(
            "stratum",
            "age",
            "first + pairs - 1 AS last",
            "earlier_pairs + room - first AS shift",
        )
    )


def match_controls(
    patients: DataFrame, exposed: Column, strata: Sequence[str], age: str, max_gap: int
) -> DataFrame:
    """Return each `exposed` patient with their matched control in the struct `control`, which is null if unmatched.

    Pairs match exactly on the `strata` columns and differ by at most `max_gap` in the integer column `age`. Matching
    is 1:1 without replacement and maximises the number of pairs. Ties are broken by a hash of the patient ID.
    """
    if max_gap < 0:
        raise ValueError("the gap between two ages cannot be negative")
    sort_keys = {
        "stratum": struct(*strata),
        "exposed": exposed,
        "age": col(age),
        "draw": xxhash64("patient_id"),
    }
    keyed = patients.select(
        *(value.alias(name) for name, value in sort_keys.items()),
        struct("*").alias("patient"),
    )
    numbered = materialize(
        with_row_number(keyed, [*sort_keys, "patient.patient_id"], "row_no")
    )
    allocations = _allocate_controls(numbered.filter("age IS NOT NULL"), max_gap)
    allocated = lookup_join(
        numbered.filter("exposed"), allocations, ["stratum", "age"], "left"
    )
    assignments = allocated.selectExpr(
        "patient", "if(row_no <= last, row_no + shift, -row_no) AS row_no"
    )
    controls = numbered.filter("NOT exposed").selectExpr("row_no", "patient AS control")
    return assignments.join(controls, "row_no", "left").select("patient.*", "control")
