"""Aggregate ward visits (stays) into hospitalisations, and select each patient's index and history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from wardline.operators.joins import lookup_join

HOSPITALIZATION_KEY = ["patient_id", "hosp_id", "centre"]
ADMISSION = "hosp_admission_datetime"
DISCHARGE = "hosp_discharge_datetime"

_COLUMN_AGGREGATES = {
    ADMISSION: F.min,
    DISCHARGE: F.max,
    "inclusion_flag": F.max,
    "icu_stay_flag": F.max,
}


def is_inclusion() -> Column:
    """Return whether a hospitalisation qualifies its patient for the study."""
    return col("inclusion_flag") == 1


def is_history() -> Column:
    """Return whether a hospitalisation was extracted as history only. A null flag is neither history nor inclusion."""
    return col("inclusion_flag") == 0


def collapse(stays: DataFrame, *extra: Column) -> DataFrame:
    """Aggregate stays to one row per hospitalisation: earliest admission, latest discharge and maximum flags.

    `icu_stay_flag` is included if present; `extra` adds further aggregates. Re-aggregating
    a result with more stays is equivalent to aggregating all the stays at once.
    """
    aggregates = [
        agg_fn(name).alias(name)
        for name, agg_fn in _COLUMN_AGGREGATES.items()
        if name in stays.columns
    ]
    return stays.groupBy(*HOSPITALIZATION_KEY).agg(*aggregates, *extra)


def pick_index(hospitalizations: DataFrame, *extra: Column) -> DataFrame:
    """Build the cohort by selecting each patient's earliest inclusion hospitalisation.

    Null admissions sort first, and ties are broken by the lowest `hosp_id`, then `centre`.
    The `extra` aggregates run over all the patient's hospitalisations, in the same shuffle.
    """
    other_columns = [
        name
        for name in _COLUMN_AGGREGATES
        if name in hospitalizations.columns and name != ADMISSION
    ]
    earliest = F.min(
        when(is_inclusion(), struct(ADMISSION, "hosp_id", "centre", *other_columns))
    )
    candidates = hospitalizations if extra else hospitalizations.filter(is_inclusion())
    patients = candidates.groupBy("patient_id").agg(earliest.alias("index"), *extra)
    index_columns = [
        f"index.{name}" for name in ("hosp_id", "centre", ADMISSION, *other_columns)
    ]
    return (
        patients.filter(col("index").isNotNull())
        .select("patient_id", *index_columns, *patients.columns[2:])
        .withColumn("inclusion_flag", col("inclusion_flag").cast("int"))
    )


def included_patients(stays: DataFrame) -> DataFrame:
    """Return the cohort's distinct `patient_id` values. Stays flagged below 1 have no effect and are skipped."""
    return (
        collapse(stays.filter(col("inclusion_flag") >= 1))
        .filter(is_inclusion())
        .select("patient_id")
        .distinct()
    )


def cohort_history(
    stays: DataFrame, hospitalizations: DataFrame | None = None
) -> DataFrame:
    """Return cohort patients' history hospitalisations. These are selected by flag, so may postdate the index.

    Pass `hospitalizations` if the stays have already been collapsed with additional columns.
    """
    history = (
        collapse(stays) if hospitalizations is None else hospitalizations
    ).filter(is_history())
    return lookup_join(
        history, included_patients(stays), ["patient_id"], "left_semi", census=stays
    )


def drop_post_index_history(stays: DataFrame) -> DataFrame:
    """Drop the stays of history hospitalisations not known to start before the patient's index admission."""
    hospitalizations = collapse(stays)
    index = pick_index(hospitalizations).select(
        "patient_id", col(ADMISSION).alias("index_admission")
    )
    history = lookup_join(
        hospitalizations.filter(is_history()),
        index,
        ["patient_id"],
        "inner",
        census=stays,
    )
    post_index_keys = history.filter(
        f"({ADMISSION} < index_admission) IS NOT TRUE"
    ).select(*HOSPITALIZATION_KEY)
    return lookup_join(stays, post_index_keys, HOSPITALIZATION_KEY, "left_anti").select(
        *stays.columns
    )
