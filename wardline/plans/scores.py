"""Comorbidity and frailty scores, computed from history codes only. Index hospitalisation codes are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, size

from wardline.operators.descriptive import describe_frequencies
from wardline.operators.scores import age_points, frailty_risk
from wardline.plans.cohort import (
    CHARLSON_COLUMNS,
    FRAILTY_COLUMNS,
    build_cohort,
    build_coded_cohort,
    load_cohort,
)
from wardline.sources.schemas import SCORE_TABLES
from wardline.sources.warehouse import Warehouse, build_published_score_table


def charlson_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Charlson comorbidity index for each cohort patient under both weighting schemes."""
    return load_cohort(spark, data_dir, CHARLSON_COLUMNS)


def charlson_age_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age-adjusted Charlson index for cohort patients with at least one history code."""
    cohort = load_cohort(
        spark, data_dir, ["age_at_admission", "charlson_score", "coded_history"]
    )
    return (
        cohort.filter(col("coded_history") == 1)
        .drop("coded_history")
        .withColumn("age_points", age_points(col("age_at_admission")))
        .withColumn("adjusted_score", col("charlson_score") + col("age_points"))
    )


def frailty_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hospital frailty risk score for each cohort patient."""
    return load_cohort(spark, data_dir, FRAILTY_COLUMNS)


def published_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both scores per cohort patient from the published code lists and weights, without reading score tables.

    `charlson_score` uses the original weights and `charlson_alt_score` the updated ones. `frailty_risk` is the
    risk category of the frailty score.
    """
    warehouse = Warehouse(
        spark,
        data_dir,
        **{name: build_published_score_table(spark, name) for name in SCORE_TABLES},
    )
    scores = build_cohort(warehouse, [*CHARLSON_COLUMNS, *FRAILTY_COLUMNS])
    return scores.withColumn("frailty_risk", frailty_risk(col("hfrs_score")))


def score_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scoring input: one row per cohort patient and distinct history code, with age at admission."""
    cohort = build_coded_cohort(Warehouse(spark, data_dir))
    return cohort.select(
        "patient_id", explode("codes").alias("concept_code"), "age_at_admission"
    )


def score_input_age_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the age distribution over the rows of `score_input`, counting each patient once per code."""
    cohort = build_coded_cohort(Warehouse(spark, data_dir)).filter(size("codes") > 0)
    age_frequencies = cohort.groupBy(col("age_at_admission").alias("value")).agg(
        F.sum(size("codes")).alias("frequency")
    )
    rename_map = {
        "rows": "input_rows",
        "mean": "mean_age",
        "sd": "sd_age",
        "min": "min_age",
        "max": "max_age",
    }
    return describe_frequencies(age_frequencies).withColumnsRenamed(rename_map)
