"""Streaming jobs. Each writes its table to `<output_dir>/<job>` and its state to `<output_dir>/<job>_state`.

By default a job processes all available files, `files_per_batch` at a time, and returns its table.
If `every` is set to a trigger interval such as '5 minutes', the job runs until it is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.numbers import percent_or_zero
from wardline.operators.changes import update_counts, compute_changes, save_changes
from wardline.operators.comorbidities import DiseaseFlags
from wardline.operators.demographics import death_date, latest_versions
from wardline.operators.descriptive import monthly_inclusions
from wardline.operators.diagnoses import diagnosis_facts
from wardline.operators.followup import open_ended, filter_valid_followup
from wardline.operators.history import HistoryProfile
from wardline.operators.hospitalizations import (
    ADMISSION,
    HOSPITALIZATION_KEY,
    collapse,
    pick_index,
)
from wardline.operators.treatments import patient_therapy
from wardline.operators.wards import classify_units, icu_occupancy
from wardline.plans.cohort import build_cohort, select_stays
from wardline.plans.followup import DATE_COLUMNS
from wardline.presets.diseases import DISEASES
from wardline.sources.warehouse import Warehouse
from wardline.streaming.live_cohort import LiveCohort, comorbidity_flags
from wardline.streaming.runtime import Feed
from wardline.survival.curves import build_event_table, kaplan_meier


def stream_hospitalizations(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate incoming ward visits and upsert them into the hospitalisations table."""
    tables = Warehouse(spark, data_dir)
    feed = Feed(spark, "stream_hospitalizations", output_dir, every)
    stays = select_stays(tables, icu=True, stays=tables.stream("stay", files_per_batch))
    return feed.upsert(collapse(stays), HOSPITALIZATION_KEY)


def stream_diagnoses(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append diagnoses, deduplicated per hospitalisation with no watermark so late duplicates are also dropped."""
    facts = Warehouse(spark, data_dir).stream("document_data", files_per_batch)
    return Feed(spark, "stream_diagnoses", output_dir, every).append(
        diagnosis_facts(facts).dropDuplicates()
    )


def stream_patient_treatments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each patient's drug flags and OMT score as drug mentions arrive."""
    mentions = Warehouse(spark, data_dir).stream("traitement", files_per_batch)
    return Feed(spark, "stream_patient_treatments", output_dir, every).upsert(
        patient_therapy(mentions), ["patient_id"]
    )


def stream_patient_comorbidities(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the cohort's disease flags from independent streams of ward visits and coded facts.

    Disease state is stored per hospitalisation because a late-arriving stay can reclassify a hospitalisation
    from medical history to an inclusion, which excludes its diagnoses from the flags.
    """
    tables = Warehouse(spark, data_dir)
    feed = Feed(spark, "stream_patient_comorbidities", output_dir, every)
    profile = HistoryProfile(DiseaseFlags(DISEASES))
    hospitalizations = feed.state("hospitalizations", HOSPITALIZATION_KEY)
    flags = feed.keyed_result(["patient_id"])

    def compute_patient_flags(summary: DataFrame) -> DataFrame:
        return comorbidity_flags(profile.cohort(summary))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        save_changes(
            flags,
            compute_changes(
                flags,
                batch_df,
                compute_patient_flags,
                hospitalizations.upsert(batch_df),
            ),
        )

    stays = select_stays(tables, stays=tables.stream("stay", files_per_batch))
    diagnoses = diagnosis_facts(tables.stream("document_data", files_per_batch))
    return feed.maintain(
        profile.summarize(profile.evidence(stays, diagnoses)), merge_batch, flags
    )


def stream_monthly_inclusions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor recruitment: count new cohort patients and their ICU percentage per centre and month.

    If a late-arriving stay changes a patient's index hospitalisation, they are reassigned to its centre and month.
    """
    tables = Warehouse(spark, data_dir)
    feed = Feed(spark, "stream_monthly_inclusions", output_dir, every)
    hospitalizations = feed.state("hospitalizations", HOSPITALIZATION_KEY)
    cohort = feed.state("cohort", ["patient_id"])
    counts = feed.counts()

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = compute_changes(
            cohort, batch_df, pick_index, hospitalizations.upsert(batch_df)
        )
        update_counts(
            counts, ["centre", "month_start"], changes, monthly_inclusions, batch_id
        )
        save_changes(cohort, changes)
        feed.result.replace(
            counts.read().withColumn(
                "icu_pct", percent_or_zero("icu_patients", "patients")
            )
        )

    stays = select_stays(tables, icu=True, stays=tables.stream("stay", files_per_batch))
    return feed.maintain(collapse(stays), merge_batch, feed.result)


def stream_icu_occupancy(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert daily ICU patient counts per centre, both overall and for inclusion stays."""
    tables = Warehouse(spark, data_dir)
    feed = Feed(spark, "stream_icu_occupancy", output_dir, every)
    occupancy = icu_occupancy(
        tables.stream("stay", files_per_batch), classify_units(tables["unit_mapping"])
    )
    return feed.upsert(occupancy, ["centre", "census_date"])


def stream_survival_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Refresh the long-term survival curves by ICU status as deaths and last contacts are reported.

    Cohort membership is fixed on the first run. The latest version of each patient record takes
    precedence regardless of arrival order, and may retract a previously reported death.
    """
    tables = Warehouse(spark, data_dir)
    feed = Feed(spark, "stream_survival_refresh", output_dir, every)
    cohort = feed.state("cohort", ["patient_id"])
    events = feed.counts()

    def count_events(patients: DataFrame) -> DataFrame:
        return build_event_table(
            filter_valid_followup(open_ended(patients)), ["icu_stay_flag"]
        )

    def apply_updates(patients: DataFrame, updates: DataFrame) -> DataFrame:
        followup_dates = updates.select(
            "patient_id", death_date().alias("death_date"), "last_seen_date"
        )
        return patients.select("patient_id", "icu_stay_flag", ADMISSION).join(
            followup_dates, "patient_id"
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = compute_changes(cohort, batch_df, apply_updates, cohort, batch_df)
        update_counts(
            events, ["icu_stay_flag", "time_days"], changes, count_events, batch_id
        )
        save_changes(cohort, changes)
        feed.result.replace(kaplan_meier(events.read(), ["icu_stay_flag"]))

    if cohort.is_new():
        cohort.replace(build_cohort(tables, ["icu_stay_flag", *DATE_COLUMNS]))
    if not events.exists():
        events.replace(count_events(cohort.read()))
    return feed.maintain(
        latest_versions(tables.stream("patient_update", files_per_batch)),
        merge_batch,
        feed.result,
    )


def stream_patient_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the full patient table from ward visits, coded facts, drug mentions and patient updates.

    Also maintains the `collapse_stays`, `patient_treatments` and `patient_comorbidities` tables.
    """
    feed = Feed(spark, "stream_patient_table", output_dir, every)
    cohort = LiveCohort(Warehouse(spark, data_dir), feed)
    return feed.maintain(
        cohort.summaries(files_per_batch),
        lambda batch_df, _: cohort.merge(batch_df),
        cohort.table,
    )
