"""Days alive and out of hospital."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, least

from wardline.functions.dates import calendar_days_between
from wardline.operators.followup import ONE_YEAR_DAYS
from wardline.operators.hospitalizations import ADMISSION, DISCHARGE
from wardline.operators.joins import join_measures, lookup_join

_DAYS_PER_WORD = 62


def _count_covered_days(horizon: int) -> Column:
    """Return an aggregate counting days from day 0 in any [`begin`, `end`) interval, by OR-ing day bitmaps."""

    def day_bit_sql(day: str, first_day: int) -> str:
        return (
            f"shiftleft(1L, least(greatest({day} - {first_day}, 0), {_DAYS_PER_WORD}))"
        )

    masks = (
        f"{day_bit_sql('end', day)} - {day_bit_sql('begin', day)}"
        for day in range(0, horizon + 1, _DAYS_PER_WORD)
    )
    return expr(" + ".join(f"bit_count(bit_or({mask}))" for mask in masks))


def with_hospital_days(
    followup: DataFrame, hospitalizations: DataFrame, horizon: int = ONE_YEAR_DAYS
) -> DataFrame:
    """Split each patient's `time_days`, at most `horizon` days from admission, into `days_in` and `days_out`.

    A hospitalisation covers admission through discharge, inclusive. It is ignored if the admission is null, and covers
    one day if the discharge is null or earlier. Overlaps count once, and intervals are not exploded into daily rows.
    """
    observed = followup.select(
        "patient_id", col(ADMISSION).alias("origin"), "time_days"
    )
    admissions = hospitalizations.filter(col(ADMISSION).isNotNull()).select(
        "patient_id", ADMISSION, DISCHARGE
    )
    first, last = (
        calendar_days_between(col("origin"), col(name).cast("date"))
        for name in (ADMISSION, DISCHARGE)
    )
    intervals = lookup_join(admissions, observed, ["patient_id"], "inner")
    intervals = intervals.withColumns(
        {"begin": first, "end": least(greatest(first, last) + 1, "time_days")}
    )
    days_in = (
        intervals.filter("end > greatest(begin, 0)")
        .groupBy("patient_id")
        .agg(_count_covered_days(horizon).alias("days_in"))
    )
    return join_measures(followup, days_in).withColumn(
        "days_out", col("time_days") - col("days_in")
    )
