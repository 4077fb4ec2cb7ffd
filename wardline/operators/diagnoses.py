"""Extraction of diagnoses and laboratory results from the shared table of coded facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode_outer, size, struct, when

from wardline.operators.hospitalizations import (
    HOSPITALIZATION_KEY,
    collapse,
    is_history,
    is_inclusion,
    pick_index,
)

# Accepted spellings of French ICD-10: 'CIM-10' exactly, or 'cim10' in any case. Listing them, rather
# than lower-casing the column, allows predicate pushdown to the Parquet reader.
DIAGNOSIS_TERMINOLOGIES = [
    "CIM-10",
    "cim10",
    "ciM10",
    "cIm10",
    "cIM10",
    "Cim10",
    "CiM10",
    "CIm10",
    "CIM10",
]

# Number of leading characters that form a code's stem (its ICD-10 category).
STEM_LENGTH = 3


def diagnosis_facts(facts: DataFrame) -> DataFrame:
    """Return the hospitalisation key and raw `concept_code` of every diagnosis, keeping duplicates."""
    return facts.filter(col("terminology_code").isin(DIAGNOSIS_TERMINOLOGIES)).select(
        *HOSPITALIZATION_KEY, "concept_code"
    )


def laboratory_results(facts: DataFrame) -> DataFrame:
    """Return the laboratory facts that have a test code and a finite `numeric_value`, keeping duplicates."""
    is_finite = F.abs("numeric_value") < float("inf")
    results = facts.filter(
        (col("terminology_code") == "LOINC")
        & col("concept_code").isNotNull()
        & is_finite
    )
    return results.select(
        *HOSPITALIZATION_KEY, "document_data_id", "concept_code", "numeric_value"
    )


def collapse_stays_with_codes(
    stays: DataFrame, diagnoses: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate stays with `collapse` and collect each hospitalisation's distinct `codes`, including null.

    Both inputs are partially aggregated before a single shuffle. Diagnoses without a stay get a row with null flags.
    """
    code_structs = diagnoses.select(
        *HOSPITALIZATION_KEY, struct("concept_code").alias("code")
    )
    codes = collect_set("code")["concept_code"].alias("codes")
    return collapse(
        stays.unionByName(code_structs, allowMissingColumns=True), codes, *extra_aggs
    )


def cohort_with_codes(stays: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Return each included patient's index hospitalisation, with the distinct non-null `codes` of their history."""
    hospitalizations = collapse_stays_with_codes(stays, diagnoses.dropna())
    relevant = hospitalizations.filter(
        is_inclusion() | (is_history() & (size("codes") > 0))
    )
    exploded = relevant.withColumn(
        "code", explode_outer(when(is_history(), col("codes")))
    )
    return pick_index(exploded, collect_set("code").alias("codes"))
