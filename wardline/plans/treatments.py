"""Drug classes and the optimal medical therapy (OMT) score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, lit

from wardline.functions.numbers import percent
from wardline.operators.drug_codes import resolve_codes
from wardline.operators.followup import fixed_horizon, filter_valid_followup
from wardline.operators.hospitalizations import ADMISSION
from wardline.operators.joins import lookup_join, with_all_levels
from wardline.operators.treatments import (
    days_on_therapy,
    ever_mentioned,
    flag_mentions,
    patient_therapy,
    pillar_start_dates,
    filter_relevant_mentions,
    therapy_score,
)
from wardline.plans.cohort import build_cohort
from wardline.plans.followup import load_followup
from wardline.presets.drugs import (
    DRUG_CLASSES,
    FOUR_PILLARS,
    NEWER_DRUG_CLASSES,
    OMT_LEVELS,
)
from wardline.sources.warehouse import Warehouse
from wardline.sources.workspace import materialize


def flag_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all drug mentions with a flag for each of the five heart-failure drug classes."""
    mentions = Warehouse(spark, data_dir)["traitement"]
    return flag_mentions(
        mentions.select(
            "patient_id",
            "text_id",
            "ent_name",
            "code_atc",
            "dose",
            "frequency_duration",
        )
    )


def patient_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drug classes ever mentioned and the OMT score for each patient with a drug mention."""
    return patient_therapy(Warehouse(spark, data_dir)["traitement"])


def therapy_coverage(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Count each patient's documented days on each drug class and on full therapy in the year after admission."""
    followup = materialize(
        load_followup(spark, data_dir, saved=patient_table).filter("time_days > 0")
    )
    return days_on_therapy(followup, Warehouse(spark, data_dir)["traitement"])


def recover_drug_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ATC codes by drug name, and return each mention with the patient's OMT score before and after."""
    mentions = resolve_codes(Warehouse(spark, data_dir)["traitement"])

    def compute_omt_score(code_col: str, output_col: str) -> DataFrame:
        relevant_mentions = filter_relevant_mentions(
            mentions.select("patient_id", col(code_col).alias("code_atc"))
        )
        return patient_therapy(relevant_mentions).select(
            "patient_id", col("omt_score").alias(output_col)
        )

    scores = compute_omt_score("resolved_atc", "omt_after").join(
        compute_omt_score("code_atc", "omt_before"), "patient_id", "left"
    )
    scored_mentions = lookup_join(mentions, scores, ["patient_id"], "left")
    return scored_mentions.select(
        "ent_id", "patient_id", "resolved_atc", "code_source", "omt_before", "omt_after"
    ).fillna(0)


def omt_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one-year mortality by OMT score under three scoring rules.

    The rules use all mentions (`all_time`), only drugs started before the admission date (`before_admission`),
    or all mentions including the two newer drug classes (`four_classes`).
    """
    warehouse = Warehouse(spark, data_dir)
    drug_classes = {**DRUG_CLASSES, **NEWER_DRUG_CLASSES}
    mentions = flag_mentions(
        filter_relevant_mentions(warehouse["traitement"], drug_classes), drug_classes
    )
    therapy = ever_mentioned(
        mentions, list(drug_classes), pillar_start_dates().alias("starts")
    )
    starts_before_admission = F.filter(
        "starts", lambda start: start < col(ADMISSION).cast("date")
    )
    rules = {
        "all_time": therapy_score(),
        "before_admission": coalesce(array_size(starts_before_admission), lit(0)),
        "four_classes": therapy_score(FOUR_PILLARS),
    }
    counts = (
        filter_valid_followup(
            fixed_horizon(build_cohort(warehouse, [ADMISSION, "death_date"]))
        )
        .join(therapy, "patient_id", "left")
        .withColumns(rules)
        .unpivot("event", list(rules), "omt_rule", "omt_score")
        .groupBy("omt_rule", "omt_score")
        .agg(count("*").alias("patients"), F.sum("event").alias("events"))
    )
    all_level_counts = with_all_levels(
        counts, omt_rule=list(rules), omt_score=OMT_LEVELS
    )
    return all_level_counts.withColumn("mortality_pct", percent("events", "patients"))
