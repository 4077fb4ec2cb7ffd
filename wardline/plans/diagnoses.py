"""Jobs for diagnoses, comorbidities and laboratory results."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    xxhash64,
)

from wardline.operators.comorbidities import (
    DiseaseFlags,
    count_patients_by_rule,
    dictionary_matches,
)
from wardline.operators.diagnoses import (
    collapse_stays_with_codes,
    diagnosis_facts,
    laboratory_results,
)
from wardline.operators.history import HistoryProfile
from wardline.operators.hospitalizations import HOSPITALIZATION_KEY, cohort_history
from wardline.operators.joins import lookup_join
from wardline.operators.ordering import with_row_number
from wardline.plans.cohort import build_cohort, load_cohort, select_stays
from wardline.presets.diseases import DISEASES
from wardline.sources.dictionaries import (
    parse_dictionary_entries,
    find_malformed_dictionaries,
    read_dictionary_files,
)
from wardline.sources.warehouse import Warehouse
from wardline.sources.workspace import materialize

log = logging.getLogger(__name__)

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%, and are nearly exact for rare codes.
SKETCH_PRECISION = 14
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def extract_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct diagnosis codes of each hospitalisation, without normalising them."""
    return diagnosis_facts(Warehouse(spark, data_dir)["document_data"]).distinct()


def history_with_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's medical history, with one row per history hospitalisation and diagnosis code."""
    tables = Warehouse(spark, data_dir)
    stays = select_stays(tables, icu=True)
    history = cohort_history(
        select_stays(tables),
        collapse_stays_with_codes(stays, diagnosis_facts(tables["document_data"])),
    )
    return history.withColumn("concept_code", explode_outer("codes")).drop("codes")


def hosp_comorbidities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve disease flags for each history hospitalisation in the cohort."""
    tables = Warehouse(spark, data_dir)
    history = cohort_history(select_stays(tables)).select(*HOSPITALIZATION_KEY)
    return HistoryProfile(DiseaseFlags(DISEASES)).per_hospitalization(
        history, diagnosis_facts(tables["document_data"])
    )


def patient_comorbidities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twelve disease flags and the cardiovascular history flag for each cohort patient."""
    return load_cohort(spark, data_dir, [*DISEASES, "cv_history"])


def comorbidity_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how disease counts change when history must precede the index, or when subcodes also match."""
    tables = Warehouse(spark, data_dir)
    return count_patients_by_rule(
        select_stays(tables), diagnosis_facts(tables["document_data"]), DISEASES
    )


def _load_dictionaries(
    spark: SparkSession, data_dir: str, path: str | None
) -> DataFrame:
    return (
        read_dictionary_files(spark, path)
        if path
        else Warehouse(spark, data_dir)["code_dictionary"]
    )


def unreadable_dictionaries(
    spark: SparkSession, data_dir: str, *, dictionary: str | None = None
) -> DataFrame:
    """Return the names of disease dictionaries that are not JSON of the shape `{disease: {code: label}}`."""
    return find_malformed_dictionaries(_load_dictionaries(spark, data_dir, dictionary))


def load_code_dictionary(
    spark: SparkSession, data_dir: str, *, dictionary: str | None = None
) -> DataFrame:
    """Load (disease, code) pairs from the user-defined dictionaries, or from the JSON files at `dictionary`.

    Malformed dictionaries are skipped, and a warning is logged for each.
    """
    dictionaries = _load_dictionaries(spark, data_dir, dictionary)
    for row in find_malformed_dictionaries(dictionaries).toLocalIterator():
        log.warning(
            "dictionary %r is skipped: it is not JSON of the shape {disease: {code: label}}",
            row[0],
        )
    return parse_dictionary_entries(dictionaries)


def dictionary_comorbidities(
    spark: SparkSession, data_dir: str, *, dictionary: str | None = None
) -> DataFrame:
    """Find the cohort patients whose history matches each disease in the user-defined dictionaries."""
    tables = Warehouse(spark, data_dir)
    entries = materialize(load_code_dictionary(spark, data_dir, dictionary=dictionary))
    return dictionary_matches(
        select_stays(tables), diagnosis_facts(tables["document_data"]), entries
    )


def patient_record_lookup(
    spark: SparkSession, data_dir: str, *, patient_id: str = "PT9E3779B97F"
) -> DataFrame:
    """Return all coded facts for one patient, numbered chronologically with null timestamps first."""
    facts = Warehouse(spark, data_dir)["document_data"].filter(
        col("patient_id") == patient_id
    )
    return with_row_number(facts, ["datetime", "document_data_id"], "row_no")


def approx_code_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact fact count and approximate patient count per diagnosis code, for feasibility checks."""
    facts = diagnosis_facts(Warehouse(spark, data_dir)["document_data"]).filter(
        col("concept_code").isNotNull()
    )
    # Hash the ID because HyperLogLog sketches ignore empty strings.
    approx_patients = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("patient_id"), SKETCH_PRECISION)
    )
    return facts.groupBy("concept_code").agg(
        count("*").alias("facts"), approx_patients.alias("approx_patients")
    )


def approx_lab_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each laboratory test during the index hospitalisation, by ICU status."""
    tables = Warehouse(spark, data_dir)
    lab_results = laboratory_results(tables["document_data"])
    cohort = build_cohort(tables, ["hosp_id", "centre", "icu_stay_flag"])
    quartiles = percentile_approx("numeric_value", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        lookup_join(
            lab_results,
            cohort,
            HOSPITALIZATION_KEY,
            "inner",
            census=tables["document_data"],
        )
        .distinct()
        .groupBy("concept_code", "icu_stay_flag")
        .agg(count("*").alias("n"), quartiles.alias("q"))
        .selectExpr(
            "concept_code",
            "icu_stay_flag",
            "n",
            "q[0] AS q1",
            "q[1] AS median",
            "q[2] AS q3",
        )
    )
