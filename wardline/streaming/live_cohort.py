"""Incremental maintenance of the patient table from four independent streams.

The streams are unioned into one streaming aggregation, which avoids stream-stream joins and makes arrival order
irrelevant. Its state holds one summary per hospitalisation, plus one per patient (null `hosp_id`) with their drug flags
and latest record version. Each micro-batch writes the changed summaries and recomputes only the affected patients.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.flags import any_flag
from wardline.operators.changes import compute_changes, save_changes
from wardline.operators.comorbidities import DiseaseFlags
from wardline.operators.demographics import to_version_struct, upsert_patients
from wardline.operators.diagnoses import diagnosis_facts
from wardline.operators.history import HistoryProfile
from wardline.operators.hospitalizations import HOSPITALIZATION_KEY
from wardline.operators.scores import score_rules
from wardline.operators.treatments import flag_mentions, therapy_score
from wardline.plans.cohort import INDEX_COLUMNS, select_stays, build_patient_rows
from wardline.presets.diseases import CARDIOVASCULAR, DISEASES
from wardline.presets.drugs import DRUG_CLASSES
from wardline.sources.schemas import SCORE_TABLES
from wardline.sources.warehouse import Warehouse
from wardline.sources.workspace import run_concurrently
from wardline.streaming.runtime import Feed


def comorbidity_flags(cohort: DataFrame) -> DataFrame:
    """Select each patient's disease flags and derive `cv_history`."""
    return cohort.select(
        "patient_id", *DISEASES, any_flag(CARDIOVASCULAR).alias("cv_history")
    )


class LiveCohort:
    """Maintains the feed's patient `table` and the intermediate tables it is derived from."""

    def __init__(self, tables: Warehouse, feed: Feed):
        tables.check("patient", "unit_mapping", *SCORE_TABLES)
        self._tables = tables
        self._profile = HistoryProfile(
            DiseaseFlags(DISEASES), scores=score_rules(**tables.check(*SCORE_TABLES))
        )
        feed.keep_rules(self._profile.digest())
        self.table = feed.keyed_result(["patient_id"])
        self._collapsed = feed.keyed_result(HOSPITALIZATION_KEY, "collapse_stays")
        self._treatments = feed.keyed_result(["patient_id"], "patient_treatments")
        self._comorbidities = feed.keyed_result(["patient_id"], "patient_comorbidities")
        self._coded = feed.state("hospitalizations", HOSPITALIZATION_KEY)
        self._versions = feed.state("versions", ["patient_id"])

    def summaries(self, files_per_batch: int | None = None) -> DataFrame:
        """Build the streaming aggregation over the union of all four input streams."""
        read_stream = partial(self._tables.stream, files_per_batch=files_per_batch)
        stays = select_stays(self._tables, True, read_stream("stay"))
        diagnoses = diagnosis_facts(read_stream("document_data"))
        streams = [
            self._profile.evidence(stays, diagnoses),
            flag_mentions(read_stream("traitement")).select(
                "patient_id", *DRUG_CLASSES
            ),
            to_version_struct(read_stream("patient_update")),
        ]
        unioned = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), streams
        )
        return self._profile.summarize(
            unioned, *(F.max(name).alias(name) for name in (*DRUG_CLASSES, "version"))
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Merge a micro-batch of changed summaries into all tables.

        Changes are detected by diffing against the patient table, which is written last so a failed batch can be retried.
        """
        hospitalizations = batch_df.filter("hosp_id IS NOT NULL").drop(
            *DRUG_CLASSES, "version"
        )
        treatments = batch_df.select("patient_id", *DRUG_CLASSES).dropna()
        updates = {
            self._coded: hospitalizations,
            self._collapsed: hospitalizations.filter(
                "icu_stay_flag IS NOT NULL"
            ).select("patient_id", *INDEX_COLUMNS),
            self._treatments: treatments.withColumn("omt_score", therapy_score()),
            self._versions: batch_df.filter("version IS NOT NULL").select(
                "patient_id", "version.*"
            ),
        }
        run_concurrently(
            batch_df.sparkSession,
            {table.path: partial(table.upsert, df) for table, df in updates.items()},
        )
        inputs = self._coded, self._treatments, self._versions, self._tables["patient"]
        changes = compute_changes(self.table, batch_df, self._patient_rows, *inputs)
        save_changes(self._comorbidities, changes, view=comorbidity_flags)
        save_changes(self.table, changes)

    def _patient_rows(
        self,
        summaries: DataFrame,
        drugs: DataFrame,
        versions: DataFrame,
        patients: DataFrame,
    ) -> DataFrame:
        return build_patient_rows(
            self._profile.cohort(summaries), drugs, upsert_patients(patients, versions)
        )
