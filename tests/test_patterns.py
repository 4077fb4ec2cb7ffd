"""Test frequent pattern mining on diagnosis codes. All patient data is synthetic."""

from itertools import combinations
from math import prod

import pytest
from pyspark.sql.functions import array_join, col, expr

from tests.compare import assert_rows_equal
from wardline.operators import patterns
from wardline.operators.joins import fits_broadcast, materialized_lookup_join

ROWS = "pattern array<string>, later array<string>, patients bigint, events bigint"


def test_frequent_patterns_match_brute_force(frame):
    histories = [
        ["A", "B", "z"],
        ["z", "B", "A", "A"],
        ["A", "B", None],
        ["A", "É"],
        ["A"],
        [None],
        [],
        None,
    ]
    patients = [(stems, i % 2) for i, stems in enumerate(histories)] * 2 + [
        (["É", "z"], 1)
    ]

    def get_event_flags(*stems):
        return [
            event for history, event in patients if set(stems) <= set(history or [])
        ]

    expected = []
    for stems in (stems for size in (2, 3, 4) for stems in combinations("ABzÉ", size)):
        count_if_independent = len(patients) * prod(
            len(get_event_flags(stem)) / len(patients) for stem in stems
        )
        if len(event_flags := get_event_flags(*stems)) >= 2:
            expected.append(
                (
                    "".join(stems),
                    len(stems),
                    len(event_flags),
                    sum(event_flags),
                    len(event_flags) / count_if_independent,
                )
            )
    patterns_df = patterns.frequent_patterns(
        frame(patients, "held array<string>, event int"), col("held"), 2, 99
    )
    assert_rows_equal(
        patterns_df.withColumn("stems", array_join("stems", "")), expected
    )


def test_projection_orders_rare_stems_before_common_stems(frame):
    df = frame(
        [([], ["A", *rare_stems], 1, 0) for rare_stems in combinations("WXYZ", 2)], ROWS
    )
    projected_rows = patterns._project_rows(
        df, patterns._find_frequent_extensions(df, 3)
    ).collect()
    assert {row.pattern[0] for row in projected_rows} == set("WXYZ")
    assert sorted(row.patients for row in projected_rows if row.later == ["A"]) == [
        1,
        2,
        3,
    ]


@pytest.mark.parametrize(("limit", "broadcast"), [("1k", True), ("8", False)])
def test_frequent_groups_are_broadcast_based_on_materialized_size(
    spark, frame, configure, limit, broadcast
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    frequent_df = (
        spark.range(1_000)
        .groupBy(expr("nullif(id % 2, 0) AS key"))
        .count()
        .filter("count > 5")
    )
    assert not fits_broadcast(frequent_df)
    joined_df = materialized_lookup_join(
        frame([(1,), (1,), (2,), (None,)], "key bigint"), frequent_df, ["key"], "inner"
    )
    assert (
        "BuildRight" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == broadcast
    assert_rows_equal(joined_df, [(1, 500), (1, 500)])
