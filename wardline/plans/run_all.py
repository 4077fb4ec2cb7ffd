"""The whole study in one go, from the input tables to saved results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from wardline.operators.quality import union_reports
from wardline.plans import regression, reports, studies
from wardline.plans.cohort import Definitions, TableBuilder
from wardline.sources.results import ResultTable
from wardline.sources.warehouse import Warehouse
from wardline.sources.workspace import resolve_output_dir, run_concurrently

ANALYSES = (
    regression.study_cox_omt_furosemide,
    studies.study_icu,
    studies.study_cv_in_icu,
    studies.study_cv_outside_icu,
    studies.study_omt,
    studies.study_omt_in_cv,
    studies.study_omt_in_icu_cv,
    studies.study_cv_one_year,
    studies.study_cv_long_term,
    studies.study_cv_fixed_horizon,
    reports.baseline_table,
    reports.medication_by_comorbidity,
    reports.prevalence_matrix,
    reports.omt_distribution,
    reports.score_histogram,
)


def study_run_all(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Save the patient table and every report and study made from it; return each result's row count.

    Run again on the same `output_dir`, it keeps the finished results and does the others. The patient
    table is finished if it was built by the study's definitions from the very files now in `data_dir`.
    Any other result is finished once it is completely saved and stems from that table.
    """
    builder = TableBuilder(Warehouse(spark, data_dir), Definitions())
    folder = resolve_output_dir(spark, output_dir)
    patients = ResultTable(spark, f"{folder}/patient_table")
    if not builder.has_built(patients):
        builder.save(folder)
    origin = {"patient_table": patients.note["version"]}

    def finish(analysis: Callable[..., DataFrame]) -> ResultTable:
        result = ResultTable(spark, f"{folder}/{analysis.__name__}")
        if result.note != origin:
            saves = (
                {"output_dir": folder}
                if "output_dir" in inspect.signature(analysis).parameters
                else {}
            )
            result.replace(
                analysis(spark, data_dir, patient_table=patients.path, **saves), origin
            )
        return result

    finished = run_concurrently(
        spark, {analysis.__name__: partial(finish, analysis) for analysis in ANALYSES}
    )
    results = {"patient_table": patients, **finished}
    counts = {
        name: saved.read().agg(count("*").alias("row_count"))
        for name, saved in results.items()
    }
    return union_reports(counts, "output_name")
