"""Event tables, Kaplan-Meier curves, and their summary, at-risk and life tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    product,
    sqrt,
    struct,
    when,
)

from wardline.functions.numbers import Z_95
from wardline.operators.followup import ONE_YEAR_DAYS
from wardline.operators.hospitalizations import ADMISSION
from wardline.operators.joins import with_all_levels

# Allow for floating-point error: a product that should be exactly 0.5 can be a few ULPs above it.
_MEDIAN_SURVIVAL_THRESHOLD = 0.500000001


def cumulative_window(by: Sequence[str] = ()) -> WindowSpec:
    """Return a window over each group's rows from its first day through the current day."""
    return (
        Window.partitionBy(*by)
        .orderBy("time_days")
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def at_risk_window(by: Sequence[str] = ()) -> WindowSpec:
    """Return a window over the risk set: each group's rows from the current day through its last day."""
    return (
        Window.partitionBy(*by)
        .orderBy(desc("time_days"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def exit_count() -> Column:
    """Return the number of patients whose follow-up ends on an event table row's day, by death or censoring."""
    return col("events") + col("censored")


def build_event_table(
    followup: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Count deaths (`events`) and `censored` patients per group and `time_days`."""
    died = col("event") == 1
    return followup.groupBy(*by, "time_days").agg(
        count_if(died).alias("events"), count_if(~died).alias("censored")
    )


def build_event_table_with_anomalies(
    followup: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Build an unfiltered event table with a separate row, including dates, for each patient with `time_days` <= 0.

    This lets one scan of the cohort serve both `find_nonpositive_followup` and, after pooling, the survival curves.
    """
    patient_cols = ["patient_id", ADMISSION, "death_date"]
    is_nonpositive = col("time_days") <= 0
    return build_event_table(
        followup,
        [*by, *(when(is_nonpositive, col(name)).alias(name) for name in patient_cols)],
    )


def pool_events(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Re-aggregate an event table to the coarser grouping `by`, or across all groups by default."""
    return events.groupBy(*by, "time_days").agg(
        F.sum("events").alias("events"), F.sum("censored").alias("censored")
    )


def kaplan_meier(
    events: DataFrame, by: Sequence[str] = (), from_day_zero: bool = False
) -> DataFrame:
    """Compute the Kaplan-Meier estimate for each group. Patients count as at risk on the day they are censored.

    If `from_day_zero` is set, add a day 0 row to each group that starts later.
    """
    at_risk = F.sum(exit_count()).over(at_risk_window(by))
    df = events.select(*by, "time_days", at_risk.alias("at_risk"), "events", "censored")
    if from_day_zero:
        current_row = struct("time_days", "at_risk", "events", "censored")
        day_zero_row = expr(
            "struct(0 AS time_days, at_risk, 0L AS events, 0L AS censored)"
        )
        needs_day_zero = (col("time_days") == col("first_day")) & (col("first_day") > 0)
        df = df.withColumn(
            "first_day", F.min("time_days").over(Window.partitionBy(*by))
        ).select(
            *by,
            inline(
                when(needs_day_zero, array(day_zero_row, current_row)).otherwise(
                    array(current_row)
                )
            ),
        )
    return df.withColumn(
        "survival",
        product(1 - col("events") / col("at_risk")).over(cumulative_window(by)),
    )


def with_confidence_interval(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the pointwise 95% confidence interval, using Greenwood's variance on the log-log scale."""
    survival = col("survival")
    greenwood = expr(
        "sum(try_divide(events, double(at_risk) * (at_risk - events)))"
    ).over(cumulative_window(by))
    half_width = when(
        (survival > 0) & (survival < 1), Z_95 * sqrt(greenwood) / -log(survival)
    ).otherwise(0.0)
    return curve.withColumns(
        {
            "ci_lower": survival ** exp(half_width),
            "ci_upper": survival ** exp(-half_width),
        }
    )


def curve_with_interval(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the Kaplan-Meier curve for plotting, starting at day 0 and including its confidence interval."""
    return with_confidence_interval(kaplan_meier(events, by, from_day_zero=True), by)


def cumulative_incidence(
    counts: DataFrame, outcome_cols: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Aalen-Johansen estimate of `event_free` survival and each competing outcome's cumulative incidence.

    `counts` has `censored` and one count per outcome for each group and day. `outcome_cols` maps each outcome's
    count column to its output incidence column.
    """
    total_events = sum(map(col, outcome_cols))
    at_risk = col("at_risk")
    prior_days = cumulative_window(by).rowsBetween(Window.unboundedPreceding, -1)
    df = counts.withColumn(
        "at_risk", F.sum(total_events + col("censored")).over(at_risk_window(by))
    )
    df = df.withColumn(
        "entering",
        coalesce(product(1 - total_events / at_risk).over(prior_days), lit(1.0)),
    )
    incidences = [
        F.sum(col("entering") * col(count_col) / at_risk)
        .over(cumulative_window(by))
        .alias(incidence_col)
        for count_col, incidence_col in outcome_cols.items()
    ]
    event_free = (col("entering") * (1 - total_events / at_risk)).alias("event_free")
    return df.select(
        *by, "time_days", "at_risk", *outcome_cols, "censored", event_free, *incidences
    )


def weighted_kaplan_meier(
    followup: DataFrame, weight_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Kaplan-Meier estimate for each group, weighting patients by `weight_col`."""
    died = col("event") == 1
    daily_totals = followup.groupBy(*by, "time_days").agg(
        count("*").alias("patients"),
        F.sum(when(died, col(weight_col)).otherwise(0.0)).alias("events"),
        F.sum(when(died, 0.0).otherwise(col(weight_col))).alias("censored"),
    )
    return daily_totals.select(
        *by,
        "time_days",
        F.sum("patients").over(at_risk_window(by)).alias("at_risk"),
        F.sum(exit_count()).over(at_risk_window(by)).alias("weighted_at_risk"),
        col("events").alias("weighted_events"),
    ).withColumn(
        "survival",
        product(expr("1 - weighted_events / weighted_at_risk")).over(
            cumulative_window(by)
        ),
    )


def summarize_curves(
    curve: DataFrame, by: Sequence[str], days: Sequence[int]
) -> DataFrame:
    """Return each curve's patient count, deaths, person-days, survival on the given days and median survival time."""
    time = col("time_days")
    survival = col("survival")
    return curve.groupBy(*by).agg(
        F.max("at_risk").alias("patients"),
        F.sum("events").alias("events"),
        F.sum(time * exit_count()).alias("person_days"),
        *(
            F.min(when(time <= day, survival).otherwise(1.0)).alias(f"survival_{day}")
            for day in days
        ),
        F.min(when(survival <= _MEDIAN_SURVIVAL_THRESHOLD, time)).alias("median_days"),
    )


def numbers_at_risk(
    events: DataFrame, by: Sequence[str], days: Sequence[int], end_of_day: bool = True
) -> DataFrame:
    """Count at-risk, dead and censored patients per group at the end of each `tick_day` (start if not `end_of_day`)."""
    time, tick = col("time_days"), col("tick_day")
    has_exited = time <= tick if end_of_day else time < tick
    return (
        events.withColumn("tick_day", explode(lit(list(days))))
        .groupBy(*by, "tick_day")
        .agg(
            F.sum(when(has_exited, 0).otherwise(exit_count())).alias("at_risk"),
            *(
                F.sum(when(has_exited, col(name)).otherwise(0)).alias(name)
                for name in ("events", "censored")
            ),
        )
    )


def monthly_life_table(
    events: DataFrame, horizon: int = ONE_YEAR_DAYS, months: int = 12
) -> DataFrame:
    """Build a life table over equal, right-closed intervals up to the horizon, with day 0 in the first interval.

    Follow-up that extends beyond the horizon is censored at the horizon.
    """
    time = col("time_days")
    month = greatest(lit(1), ceil(least(time, lit(horizon)) * months / horizon)).cast(
        "int"
    )
    counts = events.groupBy(month.alias("month_no")).agg(
        F.sum(when(time <= horizon, col("events"))).alias("observed"),
        F.sum(exit_count()).alias("removed"),
    )
    return with_all_levels(counts, month_no=range(1, months + 1)).select(
        "month_no",
        F.sum("removed").over(Window.orderBy(desc("month_no"))).alias("at_risk"),
        "observed",
        (col("removed") - col("observed")).alias("censored"),
        "removed",
    )
