"""Jobs for the cohort's follow-up times, outcomes and exclusions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce

from wardline.operators import followup
from wardline.operators.demographics import is_male
from wardline.operators.followup import (
    FollowupRule,
    fixed_horizon,
    last_seen_horizon,
    open_ended,
)
from wardline.operators.hospitalizations import ADMISSION
from wardline.operators.joins import with_all_levels
from wardline.operators.quality import followup_losses, null_counts
from wardline.plans.cohort import build_coded_cohort, load_cohort
from wardline.sources.results import save_all, get_auxiliary_dir
from wardline.sources.warehouse import Warehouse
from wardline.sources.workspace import materialize
from wardline.survival.curves import build_event_table

OUTCOME_COLUMNS = ("patient_id", "time_days", "event")
DATE_COLUMNS = (ADMISSION, "death_date", "last_seen_date")
ANALYSIS_VARIABLES = (
    "age_at_admission",
    "charlson_score",
    "hfrs_score",
    "icu_stay_flag",
    "cv_history",
    "furosemide",
    "omt_score",
)


def load_followup(
    spark: SparkSession,
    data_dir: str | None,
    columns: Sequence[str] = (),
    saved: str | None = None,
    rule: FollowupRule = fixed_horizon,
) -> DataFrame:
    """Load the cohort with `time_days`, `event` and their source dates, including patients with invalid follow-up."""
    date_columns = (ADMISSION, "death_date") if rule is fixed_horizon else DATE_COLUMNS
    return rule(
        load_cohort(
            spark, data_dir, list(dict.fromkeys([*date_columns, *columns])), saved
        )
    )


def load_coded_followup(
    spark: SparkSession, data_dir: str, columns: Sequence[str], saved: str | None
) -> DataFrame:
    """Load patients with valid one-year follow-up, with their history `codes` and index or demographic `columns`."""
    coded_cohort = build_coded_cohort(
        Warehouse(spark, data_dir), icu=not saved and "icu_stay_flag" in columns
    )
    if saved:
        cohort = load_cohort(
            spark, data_dir, [ADMISSION, "death_date", *columns], saved
        )
        coded_cohort = cohort.join(
            coded_cohort.select("patient_id", "codes"), "patient_id", "left"
        )
    codes = coalesce("codes", array()).alias("codes")
    return followup.filter_valid_followup(fixed_horizon(coded_cohort)).select(
        *OUTCOME_COLUMNS, ADMISSION, *columns, codes
    )


def load_analysis_frame(
    spark: SparkSession,
    data_dir: str | None,
    saved: str | None = None,
    variables: Sequence[str] = ANALYSIS_VARIABLES,
) -> DataFrame:
    """Load patients with valid one-year follow-up, with `male` and the requested `variables`."""
    patients = followup.filter_valid_followup(
        load_followup(spark, data_dir, ["gender", *variables], saved)
    )
    return patients.select(*OUTCOME_COLUMNS, is_male().alias("male"), *variables)


def followup_fixed_horizon(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Compute each cohort patient's one-year follow-up in calendar days, ignoring the last contact."""
    return load_followup(spark, data_dir, saved=patient_table).select(*OUTCOME_COLUMNS)


def followup_last_seen_horizon(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Compute each cohort patient's one-year follow-up, censored at the last contact."""
    return load_followup(
        spark, data_dir, saved=patient_table, rule=last_seen_horizon
    ).select(*OUTCOME_COLUMNS)


def followup_open_ended(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Compute each cohort patient's follow-up to death or the last contact, with no horizon."""
    return load_followup(spark, data_dir, saved=patient_table, rule=open_ended).select(
        *OUTCOME_COLUMNS
    )


def suspect_followup(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Return cohort patients whose death date is on or before their admission date."""
    return followup.find_nonpositive_followup(
        load_followup(spark, data_dir, saved=patient_table)
    )


def followup_audit(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Count the cohort patients excluded for null or negative times under each follow-up rule."""
    outcomes = followup.apply_all_followup_rules(
        load_cohort(spark, data_dir, DATE_COLUMNS, patient_table)
    )
    losses = followup_losses(
        build_event_table(outcomes, ["followup_rule"]), ["followup_rule"]
    )
    return with_all_levels(losses, followup_rule=list(followup.FOLLOWUP_RULES))


def analysis_null_counts(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Count nulls in each regression variable. `complete_cases` drops the affected patients."""
    return null_counts(load_analysis_frame(spark, data_dir, patient_table))


def complete_cases(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the numeric, null-free regression input. Per-column null counts are saved before rows are dropped."""
    patients = materialize(load_analysis_frame(spark, data_dir, patient_table))
    save_all(
        {"null_counts": null_counts(patients)},
        get_auxiliary_dir(spark, output_dir, "complete_cases"),
    )
    return patients.dropna()
