"""Imputation of missing ATC codes from coded mentions of the same drug name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, nullif, trim, upper

from wardline.functions.text import normalize_text
from wardline.operators.joins import lookup_join
from wardline.sources.workspace import materialize


def majority_codes(coded_mentions: DataFrame) -> DataFrame:
    """Return the `resolved_atc` used by more than half of the mentions of each non-empty `name`, if there is one."""
    code_counts = (
        coded_mentions.filter("name != ''").groupBy("name", "resolved_atc").count()
    )
    top_codes = code_counts.groupBy("name").agg(
        max_by("resolved_atc", "count").alias("resolved_atc"),
        (2 * F.max("count") > F.sum("count")).alias("wins"),
    )
    return top_codes.filter("wins").drop("wins")


def resolve_codes(mentions: DataFrame) -> DataFrame:
    """Deduplicate mentions and add `resolved_atc` and its `code_source`: 'own', 'name' or 'none'.

    A coded mention keeps its code ('own'). An uncoded one gets the majority code of its normalised name ('name'), or
    stays unresolved ('none'). Only uncoded mentions are joined by name.
    """
    normalized_atc = nullif(trim(upper("code_atc")), lit(""))
    deduplicated = mentions.select(
        "ent_id", "patient_id", "code_atc", "ent_name"
    ).distinct()
    normalized = materialize(
        deduplicated.withColumns(
            {"name": normalize_text(col("ent_name")), "resolved_atc": normalized_atc}
        )
    )
    coded = normalized.filter("resolved_atc IS NOT NULL")
    uncoded = normalized.filter("resolved_atc IS NULL").drop("resolved_atc")
    imputed = lookup_join(uncoded, majority_codes(coded), ["name"], "left")
    imputed = imputed.withColumn(
        "code_source", expr("nvl2(resolved_atc, 'name', 'none')")
    )
    return coded.withColumn("code_source", lit("own")).unionByName(materialize(imputed))
