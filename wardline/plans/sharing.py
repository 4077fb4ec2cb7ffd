"""Anonymized datasets for sharing outside the study."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from wardline.operators.anonymity import (
    bound_columns,
    validate_k_anonymity,
    with_anonymous_groups,
)
from wardline.operators.hospitalizations import ADMISSION
from wardline.plans.followup import ANALYSIS_VARIABLES, load_analysis_frame
from wardline.sources.results import ResultTable, save_all, get_auxiliary_dir
from wardline.sources.workspace import materialize, resolve_output_dir

log = logging.getLogger(__name__)

STRATA = ("centre", "male")
# Columns released only as ranges, mapped to the base names of their range columns.
GENERALIZED_COLUMNS = {"age_at_admission": "age", "admission_year": "year"}


def k_anonymous_release(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    output_dir: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Save the regression dataset for sharing, `k`-anonymized on centre, gender, age and admission year.

    The `release` table drops IDs and generalizes age and admission year to ranges; `withheld` counts patients
    suppressed because their centre and gender combination is too rare. The private patient-to-group mapping is
    returned and saved separately as `<output_dir>/k_anonymous_release`. Outcomes and scores are released unchanged.
    """
    output_root = resolve_output_dir(spark, output_dir)
    bound_cols = bound_columns(GENERALIZED_COLUMNS)
    patients = load_analysis_frame(
        spark, data_dir, patient_table, [*ANALYSIS_VARIABLES, "centre", ADMISSION]
    ).dropna()
    patients = materialize(
        patients.withColumn("admission_year", year(ADMISSION)).drop(ADMISSION)
    )
    grouped_patients = materialize(
        with_anonymous_groups(patients, STRATA, GENERALIZED_COLUMNS, k)
    )

    release_cols = [
        "centre",
        *bound_cols,
        *patients.drop("patient_id", "centre", *GENERALIZED_COLUMNS).columns,
    ]
    # Sort by the released columns so that row order does not leak patient ID order.
    release = (
        grouped_patients.filter("released").select(*release_cols).orderBy(*release_cols)
    )
    suppression_counts = grouped_patients.selectExpr(
        "count(*) AS patients", "count_if(NOT released) AS withheld"
    )
    tables = {"release": release, "withheld": suppression_counts}
    saved_tables = save_all(
        tables, get_auxiliary_dir(spark, output_root, "k_anonymous_release")
    )
    validate_k_anonymity(saved_tables["release"].read(), [*STRATA, *bound_cols], k)
    log.info(
        "of %d patients, %d are withheld", *saved_tables["withheld"].read().first()
    )
    group_mapping = grouped_patients.select(
        "patient_id",
        *STRATA,
        *GENERALIZED_COLUMNS,
        "released",
        *bound_cols,
        "group_size",
    )
    return (
        ResultTable(spark, f"{output_root}/k_anonymous_release")
        .replace(group_mapping)
        .read()
    )
