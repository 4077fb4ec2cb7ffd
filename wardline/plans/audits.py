"""Data quality checks on the input tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from wardline.operators import quality
from wardline.operators.diagnoses import diagnosis_facts
from wardline.operators.hospitalizations import HOSPITALIZATION_KEY
from wardline.operators.wards import UNIT_KEY
from wardline.plans.cohort import select_stays
from wardline.sources.results import ResultTable, get_auxiliary_dir
from wardline.sources.schemas import CLINICAL_TABLES
from wardline.sources.warehouse import Warehouse
from wardline.sources.workspace import run_concurrently

KEY_COLUMNS = {
    "patient": ["patient_id"],
    "stay": ["patient_id", "hosp_id", "stay_id"],
    "unit_mapping": ["unit_code"],
    "document_data": ["patient_id", "document_data_id", "concept_code"],
    "traitement": ["patient_id", "ent_id", "code_atc"],
}

# Check name -> (child table, parent table, join key).
FOREIGN_KEYS = {
    "stay_patient": ("stay", "patient", ["patient_id"]),
    "stay_unit": ("stay", "unit_mapping", UNIT_KEY),
    "fact_patient": ("document_data", "patient", ["patient_id"]),
    "fact_hospitalization": ("document_data", "stay", HOSPITALIZATION_KEY),
    "treatment_patient": ("traitement", "patient", ["patient_id"]),
}


def scan_clinical_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schemas of the five clinical tables, and count rows and nulls per column."""
    tables = Warehouse(spark, data_dir).check(*CLINICAL_TABLES)
    return quality.union_reports(
        {name: quality.null_counts(df) for name, df in tables.items()}, "table_name"
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct and duplicate values in the key and code columns. IDs in `patient` must be unique."""
    tables = Warehouse(spark, data_dir)
    reports = {
        name: quality.cardinalities(tables[name], columns)
        for name, columns in KEY_COLUMNS.items()
    }
    return quality.union_reports(reports, "table_name")


def orphan_treatments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drug mentions with no matching row in `patient`."""
    tables = Warehouse(spark, data_dir)
    return quality.find_unmatched_rows(
        tables["traitement"], tables["patient"], ["patient_id"]
    )


def untreated_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of patients with no drug mentions."""
    tables = Warehouse(spark, data_dir)
    treated_ids = tables["traitement"].select("patient_id").distinct()
    return (
        tables["patient"]
        .select("patient_id")
        .join(treated_ids, "patient_id", "left_anti")
    )


def link_audit(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Count rows with unmatched foreign keys, which the cohort build would silently ignore.

    Each check's failing rows are saved in `<output_dir>/link_audit_tables/<check_name>`.
    """
    tables = Warehouse(spark, data_dir).check(*CLINICAL_TABLES)
    audit_dir = get_auxiliary_dir(spark, output_dir, "link_audit")

    def check_foreign_key(check_name: str) -> DataFrame:
        child_table, parent_table, join_key = FOREIGN_KEYS[check_name]
        unmatched_table = ResultTable(spark, f"{audit_dir}/{check_name}")
        unmatched_table.replace(
            quality.find_unmatched_rows(
                tables[child_table], tables[parent_table], join_key
            )
        )
        failure_counts = unmatched_table.read().agg(
            count("*").alias("rows_failed"),
            count_distinct("patient_id").alias("patients_affected"),
        )
        return failure_counts.select(
            tables[child_table].agg(count("*")).scalar().alias("rows_checked"), "*"
        )

    reports = run_concurrently(
        spark, {name: partial(check_foreign_key, name) for name in FOREIGN_KEYS}
    )
    return quality.union_reports(reports, "check_name")


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and patients at each stage of the cohort build, for the study's flow chart."""
    tables = Warehouse(spark, data_dir)
    return quality.attrition(
        select_stays(tables), diagnosis_facts(tables["document_data"])
    )
