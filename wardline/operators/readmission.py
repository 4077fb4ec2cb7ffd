"""Follow-up from index discharge to readmission, with death as a competing risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, least, lit, when

from wardline.functions.dates import calendar_days_between
from wardline.operators.demographics import with_demographics
from wardline.operators.followup import ONE_YEAR_DAYS
from wardline.operators.hospitalizations import ADMISSION, DISCHARGE, pick_index


def readmission_followup(
    hospitalizations: DataFrame, patients: DataFrame, horizon: int = ONE_YEAR_DAYS
) -> DataFrame:
    """Return the cohort with `time_days`, `outcome` (readmission, death or censored) and any exclusion `reason`.

    Any admission after the discharge date is a readmission, and takes precedence over a same-day death. Each patient's
    distinct admission dates (bounded at one per day) are collected in the same shuffle that selects their index.
    """
    admission = col(ADMISSION)
    discharge = col(DISCHARGE)
    cohort = pick_index(
        hospitalizations, collect_set(admission.cast("date")).alias("admissions")
    )
    readmission_dates = F.filter(
        "admissions", lambda day: calendar_days_between(discharge, day) > 0
    )
    days_to_readmission = calendar_days_between(discharge, array_min(readmission_dates))
    days_to_death = calendar_days_between(discharge, col("death_date"))
    exclusion_reason = (
        when(admission.isNull(), "admission unknown")
        .when(discharge.isNull(), "discharge unknown")
        .when(discharge < admission, "discharge before admission")
        .when(days_to_death <= 0, "dead by discharge")
    )
    time = col("time_days")
    outcome = (
        when(time == horizon, "censored")
        .when(time == days_to_readmission, "readmission")
        .otherwise("death")
    )
    return (
        with_demographics(cohort, patients)
        .withColumn(
            "time_days", least(days_to_readmission, days_to_death, lit(horizon))
        )
        .withColumns({"outcome": outcome, "reason": exclusion_reason})
        .drop("admissions")
    )
