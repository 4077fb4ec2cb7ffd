"""Descriptive reports on the cohort.

Reports default to the study's columns, or to the dictionary's columns if the patient table was built with one.
Pass `diseases`, `cardiovascular` or `drugs` to override the defaults.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from wardline.functions.flags import any_flag, quoted
from wardline.functions.numbers import percent_or_zero
from wardline.operators import descriptive
from wardline.operators.comorbidities import dictionary_matches
from wardline.operators.diagnoses import diagnosis_facts
from wardline.plans.cohort import Definitions, load_cohort, select_stays
from wardline.plans.diagnoses import load_code_dictionary
from wardline.presets.drugs import DRUG_CLASSES, OMT_LEVELS, OMT_PILLARS
from wardline.presets.wards import ICU_LABELS
from wardline.sources.literals import literal_frame
from wardline.sources.results import save_all, get_auxiliary_dir
from wardline.sources.warehouse import Warehouse
from wardline.sources.workspace import materialize

SCORES = ("charlson_score", "hfrs_score")
DRUGS = tuple(DRUG_CLASSES)
OMT_DRUGS = tuple(drug for pillar in OMT_PILLARS for drug in pillar)


def _build_baseline_report(
    spark: SparkSession,
    data_dir: str,
    saved: str | None,
    diseases: Sequence[str] | None,
    drugs: Sequence[str],
) -> DataFrame:
    continuous_cols = ["age_at_admission", *SCORES]
    binary_cols = [
        *(diseases or Definitions.of(spark, saved).cardiovascular_diseases()),
        *drugs,
    ]
    cohort = load_cohort(
        spark, data_dir, ["icu_stay_flag", *continuous_cols, *binary_cols], saved
    )
    return descriptive.baseline_characteristics(
        cohort, "icu_stay_flag", ICU_LABELS, continuous_cols, binary_cols
    )


def baseline_table(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    output_dir: str | None = None,
    diseases: Sequence[str] | None = None,
    drugs: Sequence[str] = OMT_DRUGS,
) -> DataFrame:
    """Return baseline characteristics, overall and by ICU status, and save the formatted table as `display`."""
    baseline = materialize(
        _build_baseline_report(spark, data_dir, patient_table, diseases, drugs)
    )
    display_table = descriptive.format_baseline_table(baseline, ICU_LABELS)
    save_all(
        {"display": display_table},
        get_auxiliary_dir(spark, output_dir, "baseline_table"),
    )
    return baseline


def baseline_display_table(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    diseases: Sequence[str] | None = None,
    drugs: Sequence[str] = OMT_DRUGS,
) -> DataFrame:
    """Format baseline characteristics for display, with one row per variable and one string column per stratum."""
    return descriptive.format_baseline_table(
        _build_baseline_report(spark, data_dir, patient_table, diseases, drugs),
        ICU_LABELS,
    )


def _build_drug_use_report(
    spark: SparkSession,
    data_dir: str,
    saved: str | None,
    diseases: Sequence[str],
    drugs: Sequence[str],
) -> DataFrame:
    cohort = load_cohort(spark, data_dir, [*diseases, *drugs, "omt_score"], saved)
    return descriptive.drug_use_by_disease(cohort, diseases, drugs, "omt_score")


def medication_by_comorbidity(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    diseases: Sequence[str] | None = None,
    drugs: Sequence[str] = DRUGS,
) -> DataFrame:
    """Return the patient count, percentage on each drug class and OMT score range per cardiovascular disease."""
    diseases = (
        diseases or Definitions.of(spark, patient_table).cardiovascular_diseases()
    )
    return _build_drug_use_report(
        spark, data_dir, patient_table, diseases, drugs
    ).select(
        "disease",
        "patients",
        percent_or_zero("patients", "cohort_size").alias("pct_of_cohort"),
        *(percent_or_zero(drug, "patients").alias(f"pct_{drug}") for drug in drugs),
        "min_omt_score",
        "max_omt_score",
    )


def prevalence_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    diseases: Sequence[str] | None = None,
    drugs: Sequence[str] = DRUGS,
) -> DataFrame:
    """Return the percentage of patients on each drug class per disease, in long format for a heat map."""
    diseases = diseases or list(Definitions.of(spark, patient_table).diseases)
    return (
        _build_drug_use_report(spark, data_dir, patient_table, diseases, drugs)
        .unpivot(["disease", "patients"], list(drugs), "drug", "treated")
        .select(
            "disease",
            "drug",
            "patients",
            "treated",
            percent_or_zero("treated", "patients").alias("pct"),
        )
    )


def omt_distribution(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    diseases: Sequence[str] | None = None,
    cardiovascular: Sequence[str] | None = None,
) -> DataFrame:
    """Return OMT score distributions for patients with a cardiovascular disease and for those with any disease."""
    config = Definitions.of(spark, patient_table)
    diseases = diseases or config.diseases
    cardiovascular = cardiovascular or config.cardiovascular_diseases()
    populations = {
        "cardiovascular": any_flag(cardiovascular) == 1,
        "any": any_flag(diseases) == 1,
    }
    cohort = load_cohort(
        spark,
        data_dir,
        [*dict.fromkeys([*diseases, *cardiovascular]), "omt_score"],
        patient_table,
    )
    return descriptive.score_distribution(cohort, "omt_score", OMT_LEVELS, populations)


def dictionary_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    patient_table: str | None = None,
    dictionary: str | None = None,
    diseases: Sequence[str] | None = None,
    drugs: Sequence[str] = DRUGS,
) -> DataFrame:
    """Report prevalence by ICU status, drug use and OMT scores for each disease in the user-defined dictionaries.

    Disease flags are read from the patient table if `diseases` is non-empty, or if the table was built with a
    dictionary and `dictionary` is not set. Otherwise history codes are matched, as in `dictionary_comorbidities`.
    """
    profile_cols = ["icu_stay_flag", *drugs, "omt_score"]
    config = Definitions.of(spark, patient_table)
    if diseases or (config.dictionary_name and not dictionary):
        disease_cols = list(diseases or config.diseases)
        cohort = load_cohort(
            spark, data_dir, [*profile_cols, *disease_cols], patient_table
        )
        flagged_diseases = array_compact(
            array(*(when(col(quoted(name)) == 1, name) for name in disease_cols))
        )
        dictionary_name = config.dictionary_name or "study"
        patient_diseases = cohort.select(
            *profile_cols,
            lit(dictionary_name).alias("dictionary_name"),
            explode(flagged_diseases).alias("disease"),
        )
        all_diseases = literal_frame(
            spark,
            [(dictionary_name, name) for name in disease_cols],
            "dictionary_name string, disease string",
        )
    else:
        warehouse = Warehouse(spark, data_dir)
        cohort = materialize(load_cohort(spark, data_dir, profile_cols, patient_table))
        entries = materialize(
            load_code_dictionary(spark, data_dir, dictionary=dictionary)
        )
        matches = dictionary_matches(
            select_stays(warehouse),
            diagnosis_facts(warehouse["document_data"]),
            entries,
        )
        patient_diseases = matches.join(cohort, "patient_id")
        all_diseases = entries.select("dictionary_name", "disease").distinct()
    return descriptive.disease_profiles(all_diseases, patient_diseases, cohort, drugs)


def score_histogram(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Compute 20-bin histograms of the comorbidity and frailty scores."""
    return descriptive.histograms(
        load_cohort(spark, data_dir, SCORES, patient_table), SCORES
    )


def value_counts(
    spark: SparkSession, data_dir: str, *, patient_table: str | None = None
) -> DataFrame:
    """Return the sorted levels and patient counts of each grouping variable, including nulls."""
    variables = ["centre", "gender", "icu_stay_flag", "omt_score", "death_flag"]
    return descriptive.level_counts(
        load_cohort(spark, data_dir, variables, patient_table), variables
    )
