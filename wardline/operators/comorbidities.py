"""Comorbidities derived from patients' diagnosis histories."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from wardline.functions.codes import CodeSet
from wardline.operators.code_bits import CodeBitmapLayout
from wardline.operators.diagnoses import collapse_stays_with_codes
from wardline.operators.history import HistoryProfile
from wardline.operators.hospitalizations import (
    ADMISSION,
    cohort_history,
    is_history,
    pick_index,
)
from wardline.operators.joins import lookup_join
from wardline.sources.workspace import materialize


class DiseaseFlags:
    """A history measure that produces one 0/1 column per disease."""

    def __init__(self, diseases: Mapping[str, CodeSet]):
        self._diseases = dict(diseases)
        self.code_sets = list(diseases.values())

    def columns(self, layout: CodeBitmapLayout) -> dict[str, str]:
        return {
            disease: layout.has(code_set)
            for disease, code_set in self._diseases.items()
        }


def _with_disease_ids(entries: DataFrame) -> DataFrame:
    """Add an arbitrary surrogate key `disease_id` per dictionary and disease, materialised to keep it stable."""
    min_entry_id = F.min("entry_id").over(
        Window.partitionBy("dictionary_name", "disease")
    )
    numbered = entries.withColumn("entry_id", monotonically_increasing_id())
    return materialize(
        numbered.select(*entries.columns, min_entry_id.alias("disease_id"))
    )


def dictionary_matches(
    stays: DataFrame, diagnoses: DataFrame, entries: DataFrame
) -> DataFrame:
    """Count exactly matching history hospitalisations and codes per dictionary, disease and cohort patient.

    The result is in long format, so dictionaries may be any size. Unlisted codes are filtered out before
    the first shuffle, and codes fan out to their diseases only within the cohort. The aggregation sorts
    those rows several times, so it uses a surrogate key and the names are joined back afterwards.
    """
    dictionary_codes = (
        entries.filter(col("code") != "")
        .withColumnRenamed("code", "concept_code")
        .drop("label")
    )
    dictionary_codes = _with_disease_ids(dictionary_codes)
    matched = lookup_join(
        diagnoses,
        dictionary_codes.select("concept_code").distinct(),
        ["concept_code"],
        "left_semi",
    )
    history = cohort_history(stays, collapse_stays_with_codes(stays, matched))
    codes = history.withColumn("concept_code", explode("codes"))
    counts = (
        lookup_join(
            codes,
            dictionary_codes.select("concept_code", "disease_id"),
            ["concept_code"],
            "inner",
            census=diagnoses,
        )
        .groupBy("disease_id", "patient_id")
        .agg(
            count_distinct("hosp_id", "centre").alias("hospitalizations"),
            size(collect_set("concept_code")).cast("long").alias("codes"),
        )
    )
    named_counts = counts.join(
        dictionary_codes.select("disease_id", "dictionary_name", "disease").distinct(),
        "disease_id",
    )
    return named_counts.select(
        "dictionary_name", "disease", "patient_id", "hospitalizations", "codes"
    )


def count_patients_by_rule(
    stays: DataFrame, diagnoses: DataFrame, diseases: Mapping[str, CodeSet]
) -> DataFrame:
    """Count cohort patients per disease under four matching rules.

    Codes match exactly or by prefix, in all history or only in history admitted before the index
    admission. Tracking each disease's earliest admission avoids joining history to the index.
    """
    rules = {
        "exact": diseases,
        "prefix": {
            disease: codes.with_subcodes() for disease, codes in diseases.items()
        },
    }
    profile = HistoryProfile(*map(DiseaseFlags, rules.values()))
    first_seen_cols = {
        code_set: f"first_seen_{position}"
        for position, code_set in enumerate(profile.bits.code_sets)
    }

    def has_match(code_set: CodeSet) -> Column:
        return expr(f"{profile.bits.has(code_set)} = 1")

    history_admission = when(is_history(), col(ADMISSION))
    cohort = pick_index(
        profile.summarize(profile.evidence(stays, diagnoses)),
        *profile.bits.merged(where=is_history()),
        *(
            F.min(when(has_match(code_set), history_admission)).alias(name)
            for code_set, name in first_seen_cols.items()
        ),
    )

    def build_counts_struct(disease: str) -> Column:
        fields = [lit(disease).alias("disease")]
        for rule, code_sets in rules.items():
            fields.append(count_if(has_match(code_sets[disease])).alias(f"{rule}_all"))
            fields.append(
                expr(
                    f"count_if({first_seen_cols[code_sets[disease]]} < {ADMISSION}) AS {rule}_before"
                )
            )
        return struct(*fields)

    return cohort.agg(
        array(*map(build_counts_struct, diseases)).alias("diseases")
    ).select(inline("diseases"))
