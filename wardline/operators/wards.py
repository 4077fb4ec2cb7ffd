"""Identify adult intensive care units (ICU) from ward names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    explode,
    lit,
    sequence,
    when,
)

from wardline.functions.dates import calendar_days_between
from wardline.functions.flags import as_flag
from wardline.functions.text import Vocabulary, normalize_text
from wardline.operators.joins import lookup_join
from wardline.presets.wards import INTENSIVE_CARE, PAEDIATRIC

UNIT_KEY = ["centre", "unit_code"]


def classify_units(
    units: DataFrame,
    include: Vocabulary = INTENSIVE_CARE,
    exclude: Vocabulary = PAEDIATRIC,
    name_col: str = "unit_name",
    group_col: str = "unit_group",
    flag_col: str = "icu_unit_flag",
) -> DataFrame:
    """Add the normalised `name_text` and `group_text` columns and a classification flag.

    The flag is 1 if either column contains an `include` term and neither contains an `exclude` term.
    The columns are searched separately, because concatenating them could create a false phrase match.
    """
    name_text = col("name_text")
    group_text = col("group_text")
    matches_include = include.found_in(name_text) | include.found_in(group_text)
    matches_exclude = exclude.found_in(name_text) | exclude.found_in(group_text)
    text_columns = {
        "name_text": normalize_text(col(name_col)),
        "group_text": normalize_text(col(group_col)),
    }
    return units.withColumns(text_columns).withColumn(
        flag_col, as_flag(matches_include & ~matches_exclude)
    )


def label_stays(stays: DataFrame, classified_units: DataFrame) -> DataFrame:
    """Add the unit name, group and ICU flag to stays, one row per matching mapping row. Unmapped stays get flag 0."""
    labels = classified_units.select(
        *UNIT_KEY, "unit_name", "unit_group", "icu_unit_flag"
    )
    return lookup_join(stays, labels, UNIT_KEY, "left").select(
        *stays.columns,
        "unit_name",
        "unit_group",
        coalesce("icu_unit_flag", lit(0)).alias("icu_unit_flag"),
    )


def mark_icu_stays(stays: DataFrame, classified_units: DataFrame) -> DataFrame:
    """Add `icu_stay_flag` without duplicating stays. It is 1 if any mapping row for the unit is flagged."""
    icu_units = (
        classified_units.filter(col("icu_unit_flag") == 1)
        .select(*UNIT_KEY, "icu_unit_flag")
        .distinct()
    )
    return lookup_join(stays, icu_units, UNIT_KEY, "left").select(
        *stays.columns, coalesce("icu_unit_flag", lit(0)).alias("icu_stay_flag")
    )


def icu_occupancy(stays: DataFrame, classified_units: DataFrame) -> DataFrame:
    """Count distinct ICU patients per centre and `census_date`, overall and on inclusion stays.

    A stay covers every date from admission to discharge, and is skipped if either is null or they are reversed.
    Deduplicating before counting also works in streaming queries, which do not support distinct aggregations.
    """
    admitted = col("unit_admission_datetime")
    discharged = col("unit_discharge_datetime")
    icu_stays = mark_icu_stays(stays, classified_units).filter(
        (col("icu_stay_flag") == 1) & (admitted <= discharged)
    )
    nights = calendar_days_between(admitted, discharged.cast("date"))
    # An inclusion stay has a second row for each day, which counts towards `inclusion_patients`.
    included_flags = when(col("inclusion_flag") == 1, lit([False, True])).otherwise(
        lit([False])
    )
    return (
        icu_stays.withColumn("day", explode(sequence(lit(0), nights)))
        .withColumn("census_date", date_add(admitted.cast("date"), col("day")))
        .select(
            "centre",
            "census_date",
            "patient_id",
            explode(included_flags).alias("included"),
        )
        .dropDuplicates()
        .groupBy("centre", "census_date")
        .agg(
            count_if(~col("included")).alias("patients"),
            count_if("included").alias("inclusion_patients"),
        )
    )
