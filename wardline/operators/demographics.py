"""Patient demographics (age, gender and vital status) and their versioned updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from wardline.functions.dates import age_in_years
from wardline.functions.flags import as_flag, recode
from wardline.operators.hospitalizations import ADMISSION

VERSION_COLUMNS = ["extracted_at", "update_id"]


def death_date() -> Column:
    """Return the date of death from the civil register, falling back to the hospital record."""
    return coalesce("external_death_date", "internal_death_date")


def is_male() -> Column:
    """Encode `gender` as 1 for exactly 'M', 0 for exactly 'F', and null otherwise."""
    return recode(col("gender"), {"M": 1, "F": 0})


def with_demographics(cohort: DataFrame, patients: DataFrame) -> DataFrame:
    """Add gender, birth, death and last contact dates, age and `death_flag`. Unmatched patients are kept with nulls."""
    demographics = patients.select(
        "patient_id",
        "gender",
        "birth_date",
        death_date().alias("death_date"),
        "last_seen_date",
    )
    return cohort.join(demographics, "patient_id", "left").withColumns(
        {
            "age_at_admission": age_in_years(col("birth_date"), col(ADMISSION)),
            "death_flag": as_flag(col("death_date").isNotNull()),
        }
    )


def find_stale_demographics(cohort: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the `patient_id` of cohort rows whose gender, birth date or death date differs from `patients`."""
    demographics = struct("gender", "birth_date", "death_date")
    joined = with_demographics(
        cohort.select("patient_id", ADMISSION, demographics.alias("saved")), patients
    )
    return joined.filter(col("saved") != demographics).select("patient_id")


def to_version_struct(updates: DataFrame) -> DataFrame:
    """Pack all columns except `patient_id` into a `version` struct whose maximum is the latest update."""
    value_cols = updates.drop("patient_id", *VERSION_COLUMNS).columns
    return updates.select(
        "patient_id", struct(*VERSION_COLUMNS, *value_cols).alias("version")
    )


def latest_versions(updates: DataFrame) -> DataFrame:
    """Return the latest update for each patient, by `extracted_at` and then `update_id`."""
    latest = (
        to_version_struct(updates)
        .groupBy("patient_id")
        .agg(F.max("version").alias("version"))
    )
    return latest.select("patient_id", "version.*")


def upsert_patients(patients: DataFrame, latest_updates: DataFrame) -> DataFrame:
    """Upsert the output of `latest_versions` into `patients`. Matched rows are fully overwritten, even by nulls."""
    return patients.join(latest_updates, "patient_id", "left_anti").unionByName(
        latest_updates.select(*patients.columns)
    )
