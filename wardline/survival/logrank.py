"""Log-rank tests (Mantel 1966), computed from event tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from wardline.functions.numbers import chi_square_p_value
from wardline.operators.ordering import with_row_number, with_running_minimum
from wardline.sources.literals import literal_frame
from wardline.survival.curves import (
    at_risk_window,
    exit_count,
    pool_events,
    cumulative_window,
)

# Chunk size that bounds the groups-by-days matrix each task holds in memory.
GROUPS_AT_A_TIME = 2_000

# Hypergeometric variance of the daily death count, before multiplying by the groups' at-risk proportions.
_DAILY_VARIANCE_SQL = (
    "coalesce(try_divide(double(events) * (at_risk - events), at_risk - 1), 0D)"
)


def _with_test_statistics(sums: DataFrame) -> DataFrame:
    statistic = expr("if(variance > 0, pow(observed - expected, 2) / variance, 0D)")
    return sums.withColumn("statistic", statistic).withColumn(
        "p_value", chi_square_p_value(col("statistic"), 1)
    )


def with_significance(result: DataFrame, level: float = 0.05) -> DataFrame:
    """Add a `significant` flag that is true when `p_value` is below the significance `level`."""
    return result.withColumn("significant", col("p_value") < level)


def two_sample_test(
    events: DataFrame, exposed: Column, strata: Sequence[str] = ()
) -> DataFrame:
    """Test `exposed` rows against the rest; `observed`, `expected` and `variance` refer to deaths in the exposed group.

    If `strata` is given, patients are compared only within their stratum and the result includes the number of strata.
    """
    result = _two_sample_tests(events, exposed, strata=strata).drop("patients")
    return result if strata else result.drop("strata")


def _two_sample_tests(
    events: DataFrame,
    exposed: Column,
    strata: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    partition_cols = [*by, *strata]
    daily_counts = events.groupBy(*partition_cols, "time_days").agg(
        F.sum("events").alias("events"),
        F.sum(exit_count()).alias("leaving"),
        F.sum(when(exposed, col("events")).otherwise(0)).alias("exposed_events"),
        F.sum(when(exposed, exit_count()).otherwise(0)).alias("exposed_leaving"),
    )
    at_risk = F.sum("leaving").over(at_risk_window(partition_cols))
    exposed_proportion = (
        F.sum("exposed_leaving").over(at_risk_window(partition_cols)) / at_risk
    )
    sums = (
        daily_counts.withColumns({"at_risk": at_risk, "share": exposed_proportion})
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(leaving), 0) AS patients"),
            # This counts strata because `leaving` equals `at_risk` exactly once per stratum, on its last day.
            expr("count_if(leaving = at_risk) AS strata"),
            expr("coalesce(sum(exposed_events), 0) AS observed"),
            expr("coalesce(sum(events * share), 0D) AS expected"),
            expr(
                f"coalesce(sum({_DAILY_VARIANCE_SQL} * share * (1 - share)), 0D) AS variance"
            ),
        )
    )
    return _with_test_statistics(sums)


def _compute_group_factors(events: DataFrame, group: str, days: pa.Table) -> pa.Table:
    """Compute factors with the same Gram matrix as the groups' standardised daily at-risk proportions and excess deaths.

    A QR decomposition reduces each partition's groups to at most `len(days) + 1` rows.
    """
    time_days, deaths, at_risk, weight = (
        days[name].to_numpy() for name in ("time_days", "events", "at_risk", "weight")
    )
    chunk_size = GROUPS_AT_A_TIME

    def factorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, len(time_days) + 1))
        num_groups = 0
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            times, counts = chunk["exits"].flatten().flatten()
            exits = np.zeros((len(chunk), len(time_days)))
            np.add.at(
                exits,
                (
                    chunk["exits"].value_parent_indices().to_numpy(),
                    np.searchsorted(time_days, times),
                ),
                counts,
            )
            proportions = exits[:, ::-1].cumsum(axis=1)[:, ::-1] / at_risk
            rows = np.column_stack(
                [
                    proportions * np.sqrt(weight),
                    chunk["observed"].to_numpy() - proportions @ deaths,
                ]
            )
            scale = np.sqrt(proportions @ weight)
            factor = np.linalg.qr(
                np.vstack([factor, rows[scale > 0] / scale[scale > 0, None]]), "r"
            )
            num_groups += len(chunk)
        yield pa.record_batch({"groups": [num_groups], "factor": [factor.tobytes()]})

    exits = collect_list(struct("time_days", exit_count())).alias("exits")
    groups = events.groupBy(group).agg(exits, F.sum("events").alias("observed"))
    return groups.mapInArrow(
        factorize_partition, "groups bigint, factor binary"
    ).toArrow()


def _compute_test_statistic(factor: np.ndarray, weight: np.ndarray) -> float:
    """Compute the log-rank chi-square statistic from the QR factor.

    The standardised covariance is the identity minus the Gram matrix of the at-risk proportions. These sum
    to 1, so it is singular with a known null vector. The excess deaths are orthogonal to that vector, so
    adding its outer product gives the same quadratic form as using the pseudo-inverse.
    """
    proportions = factor[:, :-1]
    excess = factor[:, -1]
    null_vec = proportions @ np.sqrt(weight / weight.sum())
    return float(
        excess
        @ np.linalg.solve(
            np.eye(len(factor))
            - proportions @ proportions.T
            + np.outer(null_vec, null_vec),
            excess,
        )
    )


def multi_group_test(events: DataFrame, group: str) -> DataFrame:
    """Run a k-sample log-rank test across all non-null levels of `group`. Scans the event table twice.

    Scales to any number of levels: no k-by-k matrix is built, and the linear system is bounded by the number of days.
    """
    events = events.filter(col(group).isNotNull())
    pooled = pool_events(events).withColumn(
        "at_risk", F.sum(exit_count()).over(at_risk_window())
    )
    days = (
        pooled.withColumn("weight", expr(_DAILY_VARIANCE_SQL))
        .toArrow()
        .sort_by("time_days")
    )
    partials = _compute_group_factors(events, group, days)
    weight = days["weight"].to_numpy()
    factor = np.linalg.qr(
        np.frombuffer(b"".join(partials["factor"].to_pylist())).reshape(
            -1, len(days) + 1
        ),
        "r",
    )
    num_patients = max(days["at_risk"].to_pylist(), default=0)
    dof = max(sum(partials["groups"].to_pylist()) - 1, 0)
    row = (
        num_patients,
        dof,
        _compute_test_statistic(factor, weight) if len(factor) > 1 else 0.0,
    )
    result = literal_frame(
        events.sparkSession, [row], "patients bigint, dof int, statistic double"
    )
    return result.withColumn(
        "p_value", chi_square_p_value(col("statistic"), col("dof"))
    )


def pairwise_tests(events: DataFrame, group: str) -> DataFrame:
    """Run a log-rank test for each pair of non-null levels (`low`, `high`) and add the Bonferroni `adjusted_p`."""
    level, other = col(group), col("other")
    contrasts = (
        events.withColumn("levels", collect_set(level).over(Window.partitionBy()))
        .withColumn("other", explode("levels"))
        .filter(level != other)
        .withColumns({"low": least(level, other), "high": greatest(level, other)})
    )
    tests = _two_sample_tests(contrasts, level == col("high"), by=["low", "high"])
    adjusted_p = least(col("p_value") * count("*").over(Window.partitionBy()), lit(1.0))
    return tests.select(
        "low",
        "high",
        "patients",
        "statistic",
        "p_value",
        adjusted_p.alias("adjusted_p"),
    )


def one_vs_rest_tests(
    subgroup_events: DataFrame, all_events: DataFrame, subgroup_col: str
) -> DataFrame:
    """Run a log-rank test of each subgroup against the rest of the population. Subgroups may overlap.

    A subgroup has rows only for its members' exit days. Its test needs only the population's cumulative
    sums on those days, which avoids a cross join of subgroups and days. With m members among n at risk
    and daily variance v, the variance is sum(v * m / n) - sum(v * m^2 / n^2).
    """
    population = all_events.withColumn(
        "at_risk", F.sum(exit_count()).over(at_risk_window())
    ).select(
        "time_days",
        expr("sum(events / at_risk)").over(cumulative_window()).alias("hazard"),
        expr(f"sum({_DAILY_VARIANCE_SQL} / at_risk)")
        .over(cumulative_window())
        .alias("per_member"),
        expr(f"sum({_DAILY_VARIANCE_SQL} / at_risk / at_risk)")
        .over(cumulative_window())
        .alias("per_square"),
    )
    members_at_risk = F.sum(exit_count()).over(at_risk_window([subgroup_col]))
    sums = (
        subgroup_events.withColumns(
            {"leaving": exit_count(), "members": members_at_risk}
        )
        .join(population, "time_days")
        .groupBy(subgroup_col)
        .agg(
            expr("sum(leaving) AS patients"),
            expr("sum(events) AS observed"),
            expr("sum(hazard * leaving) AS expected"),
            expr("sum(per_member * leaving) AS linear"),
            expr("sum(per_square * leaving * (2 * members - leaving)) AS square"),
        )
    )
    # When the subgroup covers the entire risk set, the two sums differ only by floating-point error.
    variance = expr("if(linear - square > 1e-13 * linear, linear - square, 0D)")
    return _with_test_statistics(
        sums.withColumn("variance", variance).drop("linear", "square")
    )


def with_false_discovery_rate(tests: DataFrame) -> DataFrame:
    """Add `q_value`, the Benjamini-Hochberg adjustment of `p_value`."""
    ranked = with_row_number(tests, ["p_value"], "rank")
    scaled = ranked.withColumn(
        "scaled", col("p_value") * (ranked.agg(count("*")).scalar() / col("rank"))
    )
    return with_running_minimum(
        scaled, [desc("rank")], "q_value", col("scaled")
    ).select(*tests.columns, "q_value")
