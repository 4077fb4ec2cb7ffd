"""Data quality checks on the inputs, and attrition counts for each stage of the cohort build."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    inline,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
)

from wardline.functions.flags import quoted
from wardline.operators.descriptive import count_frequencies
from wardline.operators.diagnoses import collapse_stays_with_codes
from wardline.operators.hospitalizations import is_history, is_inclusion
from wardline.operators.joins import KeySet, fits_broadcast


def union_reports(reports: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union reports that have the same columns, adding each report's name as the first column, `label`."""
    labelled = [
        report.select(lit(name).alias(label), "*") for name, report in reports.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def null_counts(df: DataFrame) -> DataFrame:
    """Return each column's `null_count` alongside the table's `row_count`."""
    null_count_exprs = [
        f"count_if({name} IS NULL) AS {name}" for name in map(quoted, df.columns)
    ]
    counts = df.selectExpr("count(*) AS _rows", *null_count_exprs).unpivot(
        "_rows", None, "column_name", "null_count"
    )
    return counts.select("column_name", col("_rows").alias("row_count"), "null_count")


def cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact counts of distinct and duplicated non-null values, and whether it contains nulls."""

    def summarize_column(name: str) -> Column:
        in_column = col("variable") == name
        non_null = in_column & col("value").isNotNull()
        return struct(
            lit(name).alias("column_name"),
            count_if(non_null).alias("distinct_values"),
            count_if(non_null & (col("frequency") > 1)).alias("repeated_values"),
            (count_if(in_column & ~non_null) > 0).alias("has_null"),
        )

    summaries = count_frequencies(df, columns, "string").agg(
        array(*map(summarize_column, columns)).alias("columns")
    )
    return summaries.select(inline("columns"))


def find_unmatched_rows(
    df: DataFrame, reference: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows with no matching key in `reference`, including duplicates. Null keys never match.

    If the reference keys are too large to broadcast, only distinct keys are anti-joined; the much wider
    rows are then fetched for the unmatched keys.
    """
    reference_keys = reference.select(*keys).distinct()
    if fits_broadcast(reference_keys):
        return df.join(broadcast(reference_keys), list(keys), "left_anti").select(
            *df.columns
        )
    return KeySet(
        df.select(*keys).distinct().join(reference_keys, list(keys), "left_anti")
    ).pick(df)


def followup_losses(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count patients in an unfiltered event table: total, with null, negative or zero time, retained and removed."""
    conditions = {
        "n_before": "true",
        "n_missing": "time_days IS NULL",
        "n_negative": "time_days < 0",
        "n_zero": "time_days = 0",
        "n_after": "time_days >= 0",
        "n_removed": "time_days IS NULL OR time_days < 0",
    }
    count_sql = "coalesce(sum(events + censored) FILTER (WHERE {}), 0)"
    return events.groupBy(*by).agg(
        *(expr(count_sql.format(cond)).alias(name) for name, cond in conditions.items())
    )


def attrition(stays: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Count rows and patients at each stage of the cohort build, in one pass over each input.

    Each stage's rows are counted per patient; a patient belongs to a stage if their count is above 0.
    """
    stay_count = count_if(col("code").isNull()).alias("stays")
    history_codes = posexplode_outer(when(is_history(), col("codes"))).alias(
        "code_no", "history_code"
    )
    # History hospitalisations explode to one row per code, so hospitalisation-level counts use only the first row.
    is_first_row = coalesce("code_no", lit(0)) == 0
    per_patient = (
        collapse_stays_with_codes(stays, diagnoses, stay_count)
        .select(
            "patient_id",
            "inclusion_flag",
            "stays",
            size("codes").alias("n_codes"),
            history_codes,
        )
        .groupBy("patient_id")
        .agg(
            F.sum(when(is_first_row, col("stays"))).alias("stays"),
            count_if(is_first_row & (col("stays") > 0)).alias("hospitalizations"),
            count_if(is_inclusion()).alias("inclusions"),
            count_if(is_first_row & is_history()).alias("history"),
            F.sum(when(is_first_row, col("n_codes"))).alias("diagnoses"),
            count_if(is_history()).alias("history_diagnoses"),
            size(collect_set("history_code")).alias("history_codes"),
        )
    )
    stages = {
        "stays": "stays",
        "hospitalizations": "hospitalizations",
        "inclusions": "inclusions",
        "cohort": "if(inclusions > 0, 1, 0)",
        "history": "history",
        "cohort_history": "if(inclusions > 0, history, 0)",
        "diagnoses": "diagnoses",
        "history_diagnoses": "if(inclusions > 0, history_diagnoses, 0)",
        "score_input": "if(inclusions > 0, history_codes, 0)",
    }
    totals = [
        f"struct({stage_no} AS stage_no, '{stage}' AS stage,"
        f" coalesce(sum({count_sql}), 0) AS row_count, count_if({count_sql} > 0) AS patients)"
        for stage_no, (stage, count_sql) in enumerate(stages.items(), 1)
    ]
    return per_patient.selectExpr(f"array({', '.join(totals)}) AS stages").select(
        inline("stages")
    )
