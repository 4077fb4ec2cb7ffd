"""Scalability tests for jobs running on very large, skewed tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.compare import assert_rows_equal
from tests.remission import REMISSION, REMISSION_SCHEMA
from wardline.catalog import JOBS
from wardline.models.cox import partial_likelihood
from wardline.models.design import Design
from wardline.models.newton import maximize
from wardline.operators import joins
from wardline.operators.ordering import with_row_number, with_running_minimum
from wardline.operators.quality import find_unmatched_rows
from wardline.plans.cohort import build_cohort, patient_table_columns
from wardline.sources.keyed_table import KeyedTable
from wardline.sources.warehouse import Warehouse
from wardline.survival import contingency, curves, logrank
from wardline.survival.concordance import concordance, concordance_index


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_size(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture
def shuffled(configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(joins, "CENSUS_FRACTION", 0.5)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, frame, shuffled, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 'hot' WHEN 1 THEN 'hot and unknown' WHEN 2 THEN NULL ELSE string(id) END AS key"
    df = spark.range(0, 1_000, 1, 16).selectExpr(key_expr, "id % 3 AS payload")
    lookup = frame(
        [("hot", 1), ("hot", 2), ("3", 3), (None, 4)], "key string, value int"
    )
    salted = joins.lookup_join(df, lookup, ["key"], how)
    assert "_salt" in get_executed_plan(salted)
    assert_rows_equal(salted, df.join(lookup, "key", how))


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, frame, shuffled):
    df = spark.range(0, 9_000, 1, 32).selectExpr(
        "if(id % 10 > 0, 'hot', string(id)) AS key"
    )
    lookup = frame([("hot", 1)], "key string, value int")
    assert max_partition_size(df.join(lookup, "key", "left")) > 8_000
    assert max_partition_size(joins.lookup_join(df, lookup, ["key"], "left")) < 4_000


def test_row_numbering_spans_partitions(spark, shuffled):
    df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, NULL, id * 7919 % 100) AS moment", "id"
    )
    numbered = with_row_number(df, ["moment", "id"], "row_no")
    sorted_rows = sorted(
        df.collect(), key=lambda row: (row.moment is not None, row.moment, row.id)
    )
    assert_rows_equal(
        numbered, [(row_number, *row) for row_number, row in enumerate(sorted_rows, 1)]
    )
    assert max_partition_size(numbered) < 1_500


def test_row_numbering_of_duplicates_spans_partitions(spark, shuffled):
    numbered = with_row_number(
        spark.range(0, 3_000, 1, 16).selectExpr("'copy' AS text"), ["text"], "row_no"
    )
    assert_rows_equal(
        numbered, [(row_number, "copy") for row_number in range(1, 3_001)]
    )
    assert max_partition_size(numbered) < 1_500


@pytest.mark.parametrize(
    ("limit", "strategy"), [("10m", "BroadcastHashJoin"), ("20", "SortMergeJoin")]
)
def test_key_set_is_broadcast_only_below_threshold(
    spark, frame, configure, limit, strategy
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    keys = joins.KeySet(
        frame([(1, "a"), (1, "a"), (None, "a"), (2, "b")], "number bigint, text string")
    )
    matched = keys.pick(
        spark.range(6).selectExpr("nullif(id % 3, 0) AS number", "'a' AS text", "id")
    )
    assert strategy in get_executed_plan(matched)
    assert sorted(row.id for row in matched.collect()) == [0, 1, 3, 4]


def test_matched_rows_are_not_shuffled_when_unmatched_keys_exceed_broadcast_threshold(
    spark, configure, shuffled
):
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(0, 50_000, 1, 4).selectExpr(
        "nullif(id div 2, 7) AS key", "md5(string(id div 2)) AS payload"
    )
    unmatched = find_unmatched_rows(
        df, spark.range(25_000).filter("id % 100 > 0").toDF("key"), ["key"]
    )
    assert_rows_equal(
        unmatched.collect(), df.filter("key IS NULL OR key % 100 = 0").collect()
    )

    def count_shuffled_payloads(node) -> int:
        shuffles_payload = (
            node.nodeName() == "Exchange" and "payload" in node.schema().catalogString()
        )
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_payload
            else 0
        )
        return written + sum(
            count_shuffled_payloads(node.children().apply(i))
            for i in range(node.children().size())
        )

    assert (
        502
        <= count_shuffled_payloads(unmatched._jdf.queryExecution().executedPlan())
        < 600
    )


def test_large_key_set_matches_keys_of_wider_type(spark, frame, shuffled):
    matched = joins.KeySet(frame([(1,), (4,)], "id int")).pick(spark.range(6))
    assert_rows_equal(matched, [(1,), (4,)])


def test_running_minimum_spans_partitions(spark, shuffled):
    values = [(7919 * (i + 1)) % 1009 for i in range(500)]
    running_min = with_running_minimum(
        spark.range(500), ["id"], "lowest", expr("7919 * (id + 1) % 1009")
    )
    assert_rows_equal(running_min, [(min(values[: i + 1]), i) for i in range(500)])


def test_results_are_unchanged_after_partial_shuffle_output_loss(
    spark, frame, shuffled
):
    sc = spark._jsc.sc()
    first_shuffle_id = sc.newShuffleId()
    df = (
        spark.range(0, 2_000, 1, 16)
        .selectExpr("if(id % 2 = 0, 'hot', string(id)) AS key", "id")
        .distinct()
    )
    joined = joins.lookup_join(
        df, frame([("hot", 1)], "key string, value int"), ["key"], "left"
    )
    results = [joined, with_row_number(joined, ["key", "id"], "row_no")]
    before = [result.collect() for result in results]

    tracker = sc.env().mapOutputTracker()
    shuffle_server_id = sc.env().blockManager().shuffleServerId()
    for shuffle_id in filter(
        tracker.containsShuffle, range(first_shuffle_id, sc.newShuffleId())
    ):
        tracker.unregisterMapOutput(shuffle_id, 0, shuffle_server_id)
    for result, expected in zip(results, before):
        assert_rows_equal(result, expected)


def test_statistics_are_numerically_stable_for_hundreds_of_billions_of_patients(frame):
    events = curves.build_event_table(frame(REMISSION, REMISSION_SCHEMA), ["arm"])

    def compute_normalized_statistics(scale: int) -> list[float]:
        scaled = events.withColumns(
            {name: col(name) * scale for name in ("events", "censored")}
        )
        cells = scaled.selectExpr(
            "'' stratum",
            "time_days",
            "double(arm) x0",
            "events + censored patients",
            "events",
        )
        (estimate,) = maximize(Design(cells, ["arm"]), partial_likelihood)
        outcomes = contingency.build_contingency_table(scaled, "arm")
        return [
            estimate.coefficients[0],
            estimate.covariance[0, 0] * scale,
            concordance(scaled, "arm").select(concordance_index()).first()[0],
            logrank.multi_group_test(scaled, "arm").first().statistic / scale,
            logrank.one_vs_rest_tests(scaled, curves.pool_events(scaled), "arm")
            .first()
            .statistic
            / scale,
            contingency.independence_test(outcomes, "arm", "event").first().statistic
            / scale,
            curves.curve_with_interval(scaled, ["arm"])
            .selectExpr("max(ci_upper - ci_lower)")
            .first()[0]
            * scale**0.5,
        ]

    assert compute_normalized_statistics(10**10) == pytest.approx(
        compute_normalized_statistics(10**5), rel=1e-5
    )


def test_patient_table_scans_each_input_once_with_pushdown_and_column_pruning(
    spark, small_dir, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(
        build_cohort(Warehouse(spark, small_dir), patient_table_columns())
    )
    large_tables = "stay", "document_data", "traitement"
    scans = {
        table: re.findall(rf"FileScan.*/{table}\.parquet.*", plan)
        for table in large_tables
    }
    assert [len(table_scans) for table_scans in scans.values()] == [1, 1, 1]
    assert "In(terminology_code" in scans["document_data"][0]
    assert "text_value" not in scans["document_data"][0]
    assert (
        "ReadSchema: struct<patient_id:string,code_atc:string>"
        in scans["traitement"][0]
    )
    assert len(re.findall(r"Exchange hashpartitioning\(patient_id", plan)) == 3
    assert not re.search("Window.*patient_id", plan)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("score_input", 3),
        ("score_input_age_summary", 5),
        ("history_with_diagnoses", 5),
        ("cohort_attrition", 3),
        ("approx_lab_quartiles", 6),
    ],
)
def test_diagnoses_are_shuffled_once(spark, large_dir, configure, name, shuffles):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    assert (
        len(re.findall(r"\bExchange ", get_executed_plan(JOBS[name](spark, large_dir))))
        <= shuffles
    )


def test_single_patient_lookup_scans_small_fraction_of_state(
    spark, frame, configure, tmp_path
):
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(0, 400_000, 1, 4).selectExpr("md5(string(id)) AS patient_id", "id")
    state = (
        KeyedTable(spark, f"{tmp_path}/state", ["patient_id"])
        .replace(df)
        .upsert(df.filter("id % 10 = 0"))
    )
    matched = joins.KeySet(df.filter("id = 7").select("patient_id")).pick(state.read())
    assert [row.id for row in matched.collect()] == [7]
    scans = matched._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = [
        scans.apply(i).metrics().get("numOutputRows") for i in range(scans.size())
    ]
    assert (
        0
        < sum(metric.get().value() for metric in metrics if metric.isDefined())
        < 400_000 / 100
    )


@pytest.mark.parametrize(
    "name",
    [
        "history_with_diagnoses",
        "dictionary_comorbidities",
        "comorbidity_rule_sensitivity",
        "omt_rule_sensitivity",
        "charlson_age_adjusted",
        "baseline_display_table",
        "prevalence_matrix",
        "score_histogram",
        "chi_square_test",
        "logrank_pairwise_omt",
        "followup_rule_comparison",
        "cohort_attrition",
    ],
)
def test_plans_avoid_cartesian_joins_and_python_udfs(spark, small_dir, configure, name):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(JOBS[name](spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert plan.count("/document_data.parquet") <= 1
