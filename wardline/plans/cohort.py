"""Build the patient table, which has one row per included patient and feeds every analysis."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from wardline.functions.codes import ANY_CODE, CodeSet
from wardline.functions.flags import any_flag, quoted
from wardline.operators.comorbidities import DiseaseFlags
from wardline.operators.demographics import with_demographics
from wardline.operators.diagnoses import cohort_with_codes, diagnosis_facts
from wardline.operators.history import HistoryProfile
from wardline.operators.hospitalizations import (
    ADMISSION,
    DISCHARGE,
    HOSPITALIZATION_KEY,
    collapse,
    pick_index,
    drop_post_index_history,
)
from wardline.operators.joins import join_measures
from wardline.operators.scores import score_rules
from wardline.operators.treatments import (
    ever_mentioned,
    flag_mentions,
    patient_therapy,
    filter_relevant_mentions,
    therapy_score,
)
from wardline.operators.wards import classify_units, mark_icu_stays
from wardline.presets.diseases import CARDIOVASCULAR, DISEASES
from wardline.presets.drugs import DRUG_CLASSES
from wardline.sources.dictionaries import parse_code_sets
from wardline.sources.files import StoragePath
from wardline.sources.keyed_table import KeyedTable
from wardline.sources.results import ResultTable, read_table
from wardline.sources.schemas import CLINICAL_TABLES, SCORE_TABLES
from wardline.sources.warehouse import Warehouse
from wardline.sources.workspace import resolve_output_dir, run_concurrently

INDEX_COLUMNS = (
    "hosp_id",
    "centre",
    ADMISSION,
    DISCHARGE,
    "inclusion_flag",
    "icu_stay_flag",
)
THERAPY_COLUMNS = (*DRUG_CLASSES, "omt_score")
DEMOGRAPHIC_COLUMNS = (
    "gender",
    "birth_date",
    "death_date",
    "last_seen_date",
    "age_at_admission",
    "death_flag",
)
CHARLSON_COLUMNS = ("categories", "charlson_score", "charlson_alt_score")
FRAILTY_COLUMNS = ("stems", "hfrs_score")
# Keys of the summary tables stored with a saved patient table, so that a refresh need not reread earlier input.
SUMMARY_KEYS = {"hospitalizations": HOSPITALIZATION_KEY, "drugs": ["patient_id"]}


def patient_table_columns(diseases: Collection[str] = tuple(DISEASES)) -> list[str]:
    """Return the patient table's column names in order, excluding `patient_id`."""
    demographic_columns = ("gender", "birth_date", "death_date", "age_at_admission")
    score_columns = ("charlson_score", "hfrs_score", "omt_score")
    return [
        *INDEX_COLUMNS,
        *diseases,
        *DRUG_CLASSES,
        *demographic_columns,
        *score_columns,
        "death_flag",
    ]


def select_stays(
    tables: Warehouse, icu: bool = False, stays: DataFrame | None = None
) -> DataFrame:
    """Select the columns needed to build hospitalisations from `stays`, which defaults to the `stay` table."""
    stays = tables["stay"] if stays is None else stays
    columns = [*HOSPITALIZATION_KEY, ADMISSION, DISCHARGE, "inclusion_flag"]
    if icu:
        return mark_icu_stays(stays, classify_units(tables["unit_mapping"])).select(
            *columns, "icu_stay_flag"
        )
    return stays.select(*columns)


def build_coded_cohort(tables: Warehouse, icu: bool = False) -> DataFrame:
    """Return each included patient's index hospitalisation, demographics and distinct history `codes`."""
    cohort = cohort_with_codes(
        select_stays(tables, icu), diagnosis_facts(tables["document_data"])
    )
    return with_demographics(cohort, tables["patient"])


def build_cohort(
    tables: Warehouse,
    columns: Sequence[str],
    diseases: Mapping[str, CodeSet] = DISEASES,
) -> DataFrame:
    """Return `patient_id` and the requested columns for every included patient, reading only the required tables.

    Besides the columns listed in this module and the diseases, two flags are available: `cv_history`
    for any cardiovascular disease, and `coded_history` for any history code.
    """
    requested = {*columns, *(CARDIOVASCULAR if "cv_history" in columns else ())}
    code_sets = {
        name: codes
        for name, codes in {**diseases, "coded_history": ANY_CODE}.items()
        if name in requested
    }
    columns_by_table = {
        "unit_mapping": ["icu_stay_flag"],
        "document_data": [*code_sets, *CHARLSON_COLUMNS, *FRAILTY_COLUMNS],
        "charlson_map": CHARLSON_COLUMNS,
        "frailty_map": FRAILTY_COLUMNS,
        "traitement": THERAPY_COLUMNS,
        "patient": DEMOGRAPHIC_COLUMNS,
    }
    needed = tables.check(
        "stay",
        *(
            table
            for table, cols in columns_by_table.items()
            if requested.intersection(cols)
        ),
    )
    cohort = _build_index_with_history(tables, needed, code_sets)
    if "traitement" in needed:
        cohort = join_measures(
            cohort, patient_therapy(filter_relevant_mentions(tables["traitement"]))
        )
    if "patient" in needed:
        cohort = with_demographics(cohort, tables["patient"])
    return _select_cohort_columns(cohort, columns)


def _build_index_with_history(
    tables: Warehouse, needed: Collection[str], diseases: Mapping[str, CodeSet]
) -> DataFrame:
    stays = select_stays(tables, icu="unit_mapping" in needed)
    if "document_data" not in needed:
        return pick_index(collapse(stays))
    scores = score_rules(
        **{name: tables[name] for name in SCORE_TABLES if name in needed}
    )
    profile = HistoryProfile(DiseaseFlags(diseases), scores=scores)
    return profile.cohort(
        profile.summarize(
            profile.evidence(stays, diagnosis_facts(tables["document_data"]))
        )
    )


def _select_cohort_columns(
    cohort: DataFrame,
    columns: Sequence[str],
    cardiovascular: Sequence[str] = CARDIOVASCULAR,
) -> DataFrame:
    projection = [
        any_flag(cardiovascular).alias(name) if name == "cv_history" else quoted(name)
        for name in columns
    ]
    return cohort.select(
        *([] if "patient_id" in columns else ["patient_id"]), *projection
    )


def build_patient_rows(
    cohort: DataFrame,
    drugs: DataFrame,
    patients: DataFrame,
    diseases: Collection[str] = tuple(DISEASES),
) -> DataFrame:
    """Build the patient table by joining drug flags and demographics to the cohort's disease flags and scores."""
    with_therapy = join_measures(cohort, drugs).withColumn("omt_score", therapy_score())
    return _select_cohort_columns(
        with_demographics(with_therapy, patients), patient_table_columns(diseases)
    )


@dataclass(frozen=True)
class Definitions:
    """Build settings for a patient table, saved with it so that reports and refreshes use the same settings."""

    dictionary_name: str | None = None
    dictionary_text: str | None = None
    cardiovascular: Sequence[str] | None = None
    subcodes: bool = False
    before_index: bool = False

    @classmethod
    def of(cls, spark: SparkSession, saved: str | None) -> Definitions:
        """Load the config of the table at `saved`, or the study defaults if there is no table or stored config."""
        return cls(
            **(ResultTable(spark, saved).note.get("definitions", {}) if saved else {})
        )

    @cached_property
    def diseases(self) -> Mapping[str, CodeSet]:
        """The code set of each disease column."""
        code_sets = (
            DISEASES
            if self.dictionary_text is None
            else parse_code_sets(self.dictionary_text)
        )
        return {
            name: codes.with_subcodes() if self.subcodes else codes
            for name, codes in code_sets.items()
        }

    def cardiovascular_diseases(self) -> Sequence[str]:
        """Return the disease columns that count as cardiovascular history."""
        names = self.cardiovascular or CARDIOVASCULAR
        if unknown := [name for name in names if name not in self.diseases]:
            raise ValueError(
                f"the dictionary lacks {', '.join(unknown)}; name its cardiovascular diseases"
            )
        return names


class TableBuilder:
    """Aggregate input rows into summaries and then patient rows, for both full builds and incremental refreshes."""

    def __init__(self, tables: Warehouse, definitions: Definitions):
        tables.check(*CLINICAL_TABLES, *SCORE_TABLES)
        self._tables = tables
        self._definitions = definitions
        scores = score_rules(**{name: tables[name] for name in SCORE_TABLES})
        self._profile = HistoryProfile(
            DiseaseFlags(definitions.diseases), scores=scores
        )
        self.rules_digest = self._profile.digest()
        stays = select_stays(tables, icu=True)
        diagnoses = diagnosis_facts(tables["document_data"])
        self.evidence = {
            "hospitalizations": self._profile.evidence(stays, diagnoses),
            "drugs": flag_mentions(filter_relevant_mentions(tables["traitement"])),
        }
        self.summarize = {
            "hospitalizations": self._profile.summarize,
            "drugs": ever_mentioned,
        }

    def patient_rows(
        self, hospitalizations: DataFrame, drugs: DataFrame, patients: DataFrame
    ) -> DataFrame:
        """Build patient table rows for the patients in the summaries."""
        if self._definitions.before_index:
            hospitalizations = drop_post_index_history(hospitalizations)
        return build_patient_rows(
            self._profile.cohort(hospitalizations),
            drugs,
            patients,
            self._definitions.diseases,
        )

    def _rules(self) -> dict:
        definitions = asdict(self._definitions)
        built_in_weights = self._tables.built_in_weights
        return {
            "definitions": definitions,
            "rules": self.rules_digest,
            "built_in_weights": built_in_weights,
        }

    def _inputs(self) -> str | None:
        return self._tables.fingerprint(*CLINICAL_TABLES, *SCORE_TABLES)

    def has_built(self, table: ResultTable) -> bool:
        """Return whether the saved table is complete and matches the current input files, config and weights."""
        fingerprint = self._inputs()
        return (
            fingerprint is not None
            and {"inputs": fingerprint, **self._rules()}.items() <= table.note.items()
        )

    def save(self, output_dir: str) -> ResultTable:
        """Replace `<folder>/patient_table`, and its summaries in `<folder>/patient_table_state`."""
        spark = self._tables.spark
        metadata = {"build": uuid.uuid4().hex, **self._rules()}

        def save_summary(name: str) -> DataFrame:
            summary = KeyedTable(
                spark, f"{output_dir}/patient_table_state/{name}", SUMMARY_KEYS[name]
            )
            return summary.replace(
                self.summarize[name](self.evidence[name]), metadata
            ).read()

        save_tasks = {name: partial(save_summary, name) for name in SUMMARY_KEYS}
        fingerprint, *summaries = run_concurrently(
            spark, {"inputs": self._inputs, **save_tasks}
        ).values()
        patients = self.patient_rows(*summaries, self._tables["patient"])
        table = KeyedTable(spark, f"{output_dir}/patient_table", ["patient_id"])
        return table.replace(
            patients, metadata | {"inputs": fingerprint, "version": metadata["build"]}
        )


def load_cohort(
    spark: SparkSession,
    data_dir: str | None,
    columns: Sequence[str],
    saved: str | None = None,
) -> DataFrame:
    """Load cohort columns from the patient table at `saved`, or compute them with `build_cohort` if it is None.

    With a saved table, `data_dir` is only required for `last_seen_date`, which the table does not store.
    """
    tables = Warehouse(spark, data_dir)
    if saved is None:
        return build_cohort(tables, columns)
    cohort = read_table(spark, saved)
    if "last_seen_date" in columns:
        cohort = cohort.join(
            tables["patient"].select("patient_id", "last_seen_date"),
            "patient_id",
            "left",
        )
    cardiovascular = (
        Definitions.of(spark, saved).cardiovascular_diseases()
        if "cv_history" in columns
        else ()
    )
    return _select_cohort_columns(cohort, columns, cardiovascular)


def patient_table(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    dictionary: str | None = None,
    cardiovascular: Sequence[str] | None = None,
    subcodes: bool = False,
    before_index: bool = False,
) -> DataFrame:
    """Build the patient table, save it as `<output_dir>/patient_table` and return what was saved.

    `dictionary` is a JSON file of diseases to flag in place of the study's twelve, and `cardiovascular` names
    those of them that make a cardiovascular history. With `subcodes`, a disease's codes also match as
    prefixes. With `before_index`, history has to precede the index.
    """
    name = dictionary and dictionary.rpartition("/")[2].removesuffix(".json")
    text = dictionary and StoragePath(spark, dictionary).read_text()
    builder = TableBuilder(
        Warehouse(spark, data_dir),
        Definitions(name, text, cardiovascular, subcodes, before_index),
    )
    return builder.save(resolve_output_dir(spark, output_dir)).read()


def select_subcohort(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    where: str = "icu_stay_flag = 1 AND cv_history = 1",
) -> DataFrame:
    """Return the patient table rows that match a SQL predicate, with `cv_history` and `any_comorbidity` added."""
    diseases = Definitions.of(spark, patient_table).diseases
    cohort = load_cohort(
        spark, data_dir, [*patient_table_columns(diseases), "cv_history"], patient_table
    )
    return cohort.withColumn("any_comorbidity", any_flag(diseases)).filter(where)
