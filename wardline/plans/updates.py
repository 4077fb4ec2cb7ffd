"""Incremental updates of saved tables. Updates are idempotent, so an interrupted or repeated run is safe to retry."""

from __future__ import annotations

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wardline.operators.changes import (
    accumulate,
    merge_action,
    compute_changes,
    save_changes,
)
from wardline.operators.demographics import latest_versions, find_stale_demographics
from wardline.plans.cohort import SUMMARY_KEYS, Definitions, TableBuilder
from wardline.sources.keyed_table import KeyedTable
from wardline.sources.warehouse import Warehouse
from wardline.sources.workspace import materialize, resolve_output_dir, run_concurrently


def _align_to_saved_list(latest: DataFrame, listed: DataFrame) -> DataFrame:
    """Add `merge_action` to the latest versions and project them to the saved patient list's columns."""
    action = when(col("merge_action") != "inserted", "updated").otherwise("inserted")
    joined_df = latest.join(
        listed.select("patient_id", "merge_action"), "patient_id", "left"
    )
    return joined_df.withColumn("merge_action", action).select(*listed.columns)


def patient_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert `patient_update` into the saved patient list and return the full list.

    A patient's latest version overwrites the whole row, so it can clear a death date. `merge_action` is relative
    to the original list. The list is stored as plain Parquet in `<output_dir>/patient` so it can be used as an
    input. It is initialised from `patient`, and each delivery rewrites only the affected buckets.
    """
    tables = Warehouse(spark, data_dir).check("patient", "patient_update")
    base_dir = resolve_output_dir(spark, output_dir)
    patients = KeyedTable(spark, f"{base_dir}/patient", ["patient_id"])
    versions = KeyedTable(spark, f"{base_dir}/patient_state", ["patient_id"])
    if patients.is_new():
        patients.replace(
            tables["patient"].selectExpr(
                "*", "bigint(NULL) AS update_id", "'unchanged' AS merge_action"
            )
        )
    affected_df = accumulate(versions, tables["patient_update"], latest_versions)
    save_changes(
        patients,
        compute_changes(
            patients, affected_df, _align_to_saved_list, versions, patients
        ),
    )
    return patients.read()


def refresh_patient_table(delivery: Warehouse, output_dir: str) -> DataFrame:
    """Merge a delivery into the table that `patient_table` saved in `output_dir`, or build it if it is missing.

    The delivery's `stay`, `document_data` and `traitement` are incremental; its other tables are full
    snapshots. Earlier input is never reread: only patients with new rows or changed demographics are
    recomputed, from their saved summaries, and only buckets with changed rows are rewritten.
    A stay keeps the ICU flag it was assigned from the ward mapping at ingestion.
    Returns the full table, with each row's `merge_action` for this delivery.
    """
    spark = delivery.spark
    state_dir = f"{output_dir}/patient_table_state"
    table = KeyedTable(spark, f"{output_dir}/patient_table", ["patient_id"])
    if not table.is_claimed():
        new_table = TableBuilder(delivery, Definitions()).save(output_dir)
        return new_table.read().withColumn("merge_action", lit("inserted"))

    summaries = {
        name: KeyedTable(spark, f"{state_dir}/{name}", keys)
        for name, keys in SUMMARY_KEYS.items()
    }
    metadata = summaries["hospitalizations"].note
    if (
        not metadata
        or summaries["drugs"].note != metadata
        or table.note.get("build") != metadata["build"]
    ):
        raise ValueError(
            f"the last build of {table.path} did not finish; run patient_table again"
        )
    builder = TableBuilder(delivery, Definitions(**metadata["definitions"]))
    if builder.rules_digest != metadata["rules"]:
        raise ValueError(
            f"{table.path} was built with other code sets and weights; run patient_table again"
        )

    merge_tasks = {
        name: partial(
            accumulate, summary, builder.evidence[name], builder.summarize[name]
        )
        for name, summary in summaries.items()
    }
    demographics_task = partial(
        materialize, find_stale_demographics(table.read(), delivery["patient"])
    )
    affected_df = reduce(
        DataFrame.union,
        run_concurrently(
            spark, merge_tasks | {"demographics": demographics_task}
        ).values(),
    )
    changes_df = compute_changes(
        table,
        affected_df,
        builder.patient_rows,
        *summaries.values(),
        delivery["patient"],
    )
    save_changes(
        table, changes_df, metadata | {"inputs": None, "version": uuid.uuid4().hex}
    )
    actions_df = changes_df.select("patient_id", merge_action().alias("merge_action"))
    return (
        table.read()
        .join(actions_df, "patient_id", "left")
        .fillna("unchanged", ["merge_action"])
    )


def patient_table_refresh(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Refresh the saved patient table with the new stays, facts and drug mentions in `data_dir`."""
    return refresh_patient_table(
        Warehouse(spark, data_dir), resolve_output_dir(spark, output_dir)
    )
