"""Follow-up rules. Each adds `time_days`, measured from the index admission, and `event`, which is 1 for a death.

The rules differ in how they handle edge cases:

    ============================  ===============  =================  ==============
                                  fixed_horizon    last_seen_horizon  open_ended
    ============================  ===============  =================  ==============
    time unit                     calendar days    full 24 hours      full 24 hours
    death on the admission day    event at 0       censored (*)       event at 0
    death on an earlier day       negative time    censored           negative time
    death on the horizon day      censored         event              event
    alive, last contact unknown   horizon          horizon            null time
    ============================  ===============  =================  ==============

(*) Unless admitted at midnight, because dates are interpreted as the start of the day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, least, lit, struct, when

from wardline.functions.dates import (
    calendar_days_between,
    start_of_day,
    full_days_between,
)
from wardline.functions.flags import as_flag
from wardline.operators.hospitalizations import ADMISSION

ONE_YEAR_DAYS = 365

FollowupRule = Callable[[DataFrame], DataFrame]


def fixed_horizon(cohort: DataFrame, horizon: int = ONE_YEAR_DAYS) -> DataFrame:
    """Compute follow-up to a known death before the horizon, otherwise censor at the horizon."""
    admission = col(ADMISSION)
    days_to_death = calendar_days_between(admission, col("death_date"))
    time_days = when(admission.isNotNull(), least(days_to_death, lit(horizon)))
    return cohort.withColumns(
        {"time_days": time_days, "event": as_flag(days_to_death < horizon)}
    )


def last_seen_horizon(cohort: DataFrame, horizon: int = ONE_YEAR_DAYS) -> DataFrame:
    """Compute follow-up to a death between admission and the horizon.

    Other patients are censored at the last contact or the horizon, whichever is earlier.
    """
    admission = col(ADMISSION)
    death_date = col("death_date")
    has_event = (start_of_day(death_date) >= admission) & (
        calendar_days_between(admission, death_date) <= horizon
    )
    censoring_time = least(
        full_days_between(admission, col("last_seen_date")), lit(horizon)
    )
    time_days = when(has_event, full_days_between(admission, death_date)).when(
        admission.isNotNull(), censoring_time
    )
    return cohort.withColumns({"time_days": time_days, "event": as_flag(has_event)})


def open_ended(cohort: DataFrame) -> DataFrame:
    """Compute follow-up to death, otherwise censor at the last contact. No horizon applies."""
    time_days = full_days_between(
        col(ADMISSION), coalesce("death_date", "last_seen_date")
    )
    return cohort.withColumns(
        {"time_days": time_days, "event": as_flag(col("death_date").isNotNull())}
    )


FOLLOWUP_RULES: dict[str, FollowupRule] = {
    "fixed_horizon": fixed_horizon,
    "last_seen_horizon": last_seen_horizon,
    "open_ended": open_ended,
}


def apply_all_followup_rules(cohort: DataFrame) -> DataFrame:
    """Return one row per patient and `followup_rule`, in a single pass over the cohort."""
    outcomes = cohort
    for name, rule in FOLLOWUP_RULES.items():
        outcomes = rule(outcomes).withColumn(
            name, struct(lit(name).alias("followup_rule"), "time_days", "event")
        )
    return outcomes.select(*cohort.columns, inline(array(*FOLLOWUP_RULES)))


def filter_valid_followup(followup: DataFrame) -> DataFrame:
    """Drop rows whose follow-up time is null or negative."""
    return followup.filter(col("time_days") >= 0)


def find_nonpositive_followup(followup: DataFrame) -> DataFrame:
    """Return patients with non-positive follow-up time, with a `reason` of 'negative' or 'zero'."""
    time_days = col("time_days")
    reason = when(time_days < 0, "negative").otherwise("zero")
    return followup.filter(time_days <= 0).select(
        "patient_id", ADMISSION, "death_date", "time_days", reason.alias("reason")
    )
