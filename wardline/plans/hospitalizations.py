"""Jobs for wards, hospitalisations and cohort selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.operators.hospitalizations import (
    ADMISSION,
    cohort_history,
    collapse,
    is_history,
    is_inclusion,
    drop_post_index_history,
)
from wardline.operators.ordering import top_n_rows
from wardline.operators.wards import classify_units, label_stays
from wardline.plans.cohort import (
    DEMOGRAPHIC_COLUMNS,
    INDEX_COLUMNS,
    load_cohort,
    select_stays,
)
from wardline.sources.warehouse import Warehouse


def flag_icu_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ward with its normalised name and group, and an adult ICU flag."""
    return classify_units(Warehouse(spark, data_dir)["unit_mapping"])


def stays_with_icu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stay with its ward's name, group and ICU flag."""
    tables = Warehouse(spark, data_dir)
    return label_stays(tables["stay"], classify_units(tables["unit_mapping"]))


def collapse_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stays into one row per hospitalisation, with admission, discharge, inclusion flag and ICU flag."""
    return collapse(select_stays(Warehouse(spark, data_dir), icu=True))


def inclusion_hosps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hospitalisations that qualify for the study, including those after a patient's first."""
    return collapse_stays(spark, data_dir).filter(is_inclusion())


def load_history_hospitalizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hospitalisations extracted only as medical history, for all patients."""
    return collapse_stays(spark, data_dir).filter(is_history())


def load_cohort_history(
    spark: SparkSession, data_dir: str, *, before_index: bool = False
) -> DataFrame:
    """Return the cohort's history hospitalisations. With `before_index`, keep only those preceding the index."""
    stays = select_stays(Warehouse(spark, data_dir), icu=True)
    return cohort_history(drop_post_index_history(stays) if before_index else stays)


def index_hospitalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's first hospitalisation flagged for inclusion. These rows define the cohort."""
    return load_cohort(spark, data_dir, INDEX_COLUMNS)


def cohort_preview(spark: SparkSession, data_dir: str, *, rows: int = 5) -> DataFrame:
    """Return the first rows of the cohort, ordered by `patient_id` for a deterministic preview."""
    return top_n_rows(index_hospitalization(spark, data_dir), ["patient_id"], rows)


def cohort_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort patient's gender, age at index admission, death date and last contact date."""
    return load_cohort(spark, data_dir, [ADMISSION, *DEMOGRAPHIC_COLUMNS])
