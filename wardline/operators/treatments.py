"""Derive drug classes from the drug mentions in clinical letters."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    transform,
    try_divide,
    upper,
    when,
)

from wardline.functions.codes import DrugClass
from wardline.functions.dates import calendar_days_between, parse_yyyymmdd
from wardline.functions.flags import any_flag, as_flag
from wardline.operators.followup import ONE_YEAR_DAYS
from wardline.operators.hospitalizations import ADMISSION
from wardline.operators.joins import join_measures, lookup_join
from wardline.presets.drugs import DRUG_CLASSES, OMT_PILLARS

Pillars = Sequence[Sequence[str]]

_DAYS_PER_WORD = 62


def filter_relevant_mentions(
    mentions: DataFrame, classes: Mapping[str, DrugClass] = DRUG_CLASSES
) -> DataFrame:
    """Keep the mentions that may set a flag, to reduce the shuffle where missing patients count as untreated."""
    prefixes = "|".join(
        re.escape(prefix)
        for drug_class in classes.values()
        for prefix in drug_class.prefixes
    )
    return mentions.filter(upper("code_atc").rlike(f"^(?:{prefixes})"))


def flag_mentions(
    mentions: DataFrame, classes: Mapping[str, DrugClass] = DRUG_CLASSES
) -> DataFrame:
    """Upper-case `code_atc`, replacing null with '', and add a 0/1 flag column per drug class."""
    code = col("code_atc")
    return mentions.withColumn("code_atc", upper(coalesce(code, lit("")))).withColumns(
        {
            name: as_flag(drug_class.contains(code))
            for name, drug_class in classes.items()
        }
    )


def ever_mentioned(
    flagged: DataFrame, classes: Sequence[str] = tuple(DRUG_CLASSES), *extra: Column
) -> DataFrame:
    """Flag each drug class mentioned for a patient, regardless of date, and compute any `extra` aggregates."""
    return flagged.groupBy("patient_id").agg(
        *(F.max(name).alias(name) for name in classes), *extra
    )


def therapy_score(pillars: Pillars = OMT_PILLARS) -> Column:
    """Count the pillars for which any class flag is 1."""
    return sum(any_flag(classes) for classes in pillars)


def pillar_start_dates(pillars: Pillars = OMT_PILLARS) -> Column:
    """Aggregate flagged mentions into a sorted array of each pillar's earliest date, omitting undated pillars.

    Mentions whose `ent_start` is not a valid date are ignored.
    """
    start_date = parse_yyyymmdd(col("ent_start"))
    earliest_dates = [
        F.min(when(any_flag(classes) == 1, start_date)) for classes in pillars
    ]
    return sort_array(array_compact(array(*earliest_dates)))


def therapy_periods(followup: DataFrame, mentions: DataFrame) -> DataFrame:
    """Split each follow-up into periods, `first_day` through `time_days`, with a constant `omt_score`.

    A pillar counts from the day after its first dated mention. Only the last period keeps the `event`.
    """
    starts = (
        flag_mentions(filter_relevant_mentions(mentions))
        .groupBy("patient_id")
        .agg(pillar_start_dates().alias("starts"))
    )
    change_days = transform(
        "starts",
        lambda start: greatest(
            calendar_days_between(col(ADMISSION), start) + 1, lit(0)
        ),
    )
    last_day = least(get("rises", col("omt_score")) - 1, col("time_days"))
    return (
        followup.select("patient_id", ADMISSION, "time_days", "event")
        .join(starts, "patient_id", "left")
        .withColumn("rises", coalesce(change_days, array()))
        .select(
            "*", posexplode(array_prepend("rises", 0)).alias("omt_score", "first_day")
        )
        .filter(col("first_day") <= last_day)
        .select(
            "patient_id",
            "omt_score",
            "first_day",
            last_day.alias("time_days"),
            as_flag((col("event") == 1) & (last_day == col("time_days"))).alias(
                "event"
            ),
        )
    )


def days_on_therapy(
    followup: DataFrame, mentions: DataFrame, horizon: int = ONE_YEAR_DAYS
) -> DataFrame:
    """Count each patient's days within `time_days` (at most `horizon`) covered by each drug class and by all pillars.

    A mention covers `ent_start` through `ent_end`, or one day if it has no valid end. Days are encoded as bitmaps,
    so overlapping mentions are merged by bitwise OR before the shuffle and are not exploded into daily rows.
    """
    observed = followup.select("patient_id", ADMISSION, "time_days")
    dates = [parse_yyyymmdd(col(name)).alias(name) for name in ("ent_start", "ent_end")]
    parsed = flag_mentions(filter_relevant_mentions(mentions)).select(
        "patient_id", *DRUG_CLASSES, *dates
    )
    first, last = (
        calendar_days_between(col(ADMISSION), col(name))
        for name in ("ent_start", "ent_end")
    )
    intervals = lookup_join(
        parsed.filter("ent_start IS NOT NULL"),
        observed,
        ["patient_id"],
        "inner",
        census=mentions,
    )
    intervals = intervals.withColumns(
        {"begin": first, "end": least(greatest(first, last) + 1, "time_days")}
    )

    def day_bit_sql(day: str) -> str:
        return f"shiftleft(1L, least(greatest({day} - word * {_DAYS_PER_WORD}, 0), {_DAYS_PER_WORD}))"

    bitmaps = (
        intervals.withColumn(
            "word", explode(lit(list(range(horizon // _DAYS_PER_WORD + 1))))
        )
        .withColumn("days", expr(f"{day_bit_sql('end')} - {day_bit_sql('begin')}"))
        .filter("days > 0")
        .groupBy("patient_id", "word")
        .agg(*(expr(f"bit_or({name} * days) AS {name}") for name in DRUG_CLASSES))
    )
    pillar_masks = [f"({' | '.join(classes)})" for classes in OMT_PILLARS]
    counts = {f"{name}_days": f"bit_count({name})" for name in DRUG_CLASSES} | {
        "full_omt_days": f"bit_count({' & '.join(pillar_masks)})",
        "points": " + ".join(f"bit_count{mask}" for mask in pillar_masks),
    }
    totals = bitmaps.groupBy("patient_id").agg(
        *(expr(f"int(sum({sql})) AS {name}") for name, sql in counts.items())
    )
    coverage = join_measures(observed.drop(ADMISSION), totals)
    return coverage.withColumn(
        "mean_omt_score", try_divide("points", "time_days")
    ).drop("points")


def patient_therapy(
    mentions: DataFrame,
    classes: Mapping[str, DrugClass] = DRUG_CLASSES,
    pillars: Pillars = OMT_PILLARS,
) -> DataFrame:
    """Return the drug class flags and `omt_score` for each patient with a mention.

    Mentions after admission are included, so survival comparisons favour therapy (immortal time bias): a patient
    has to survive to be mentioned. `therapy_periods` avoids this.
    """
    flags = ever_mentioned(flag_mentions(mentions, classes), list(classes))
    return flags.withColumn("omt_score", therapy_score(pillars))
