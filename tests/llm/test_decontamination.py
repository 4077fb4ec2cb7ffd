import random

import pytest
from pyspark.sql.functions import xxhash64

from tests.compare import assert_rows_equal
from tests.llm.samples import (
    assert_job_matches_sql,
    normalized_words,
    huge_prose,
    edge_case_rows,
    generate_text,
)
from wardline.llm import queries
from wardline.llm.corpus import read_table
from wardline.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    measure_contamination,
    find_candidate_positions,
)
from wardline.llm.sieve import sift

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_contamination(text, items, rule):
    doc_words = normalized_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, normalized_words(text))
        for item_id, text in items
        if normalized_words(text)
    ):
        window_size = min(len(item_words), rule.window_words)
        shingle_size = min(window_size, rule.shingle_words)
        for window in (
            item_words[item_start : item_start + window_size]
            for item_start in range(len(item_words) - window_size + 1)
        ):
            for start in range(len(doc_words) - window_size + 1):
                offsets = range(window_size - shingle_size + 1)
                matches = [
                    doc_words[start + i : start + i + shingle_size]
                    == window[i : i + shingle_size]
                    for i in offsets
                ]
                if sum(matches) >= rule.containment * len(matches):
                    matched_positions.update(range(start, start + window_size))
                    item_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        sorted(str(item_id) for item_id in item_ids - {None}),
    )


@pytest.mark.parametrize(
    "rule", [OverlapRule(), OverlapRule(6, 2, containment=0.6, broadcast_bytes=0)]
)
def test_matches_brute_force_on_small_vocabulary(corpus, frame, rule):
    rng = random.Random(1)

    def make_text(length):
        return "".join(
            rng.choice(["a", "B", "b", "É"]) + rng.choice(" ,\n_")
            for _ in range(length)
        )

    items = [
        (i, make_text(length)) for i, length in enumerate([5, 6, 9, 10, 11, 14, 20], 7)
    ]
    items += [
        (1, "lone"),
        (2, "Two words"),
        (3, None),
        (4, "?!"),
        (None, "no id here"),
        items[0],
        (20, items[3][1]),
    ]
    rows = [(i, make_text(rng.randint(0, 60))) for i in range(40)] + [
        row for row in edge_case_rows() if row[0] != 904
    ]
    rows += [
        (50 + i, f"{make_text(i % 3)}{item or ''} {make_text(i % 2)}")
        for i, (_, item) in enumerate(items)
    ]
    rows += [(None, "LONE, two"), (70, "two-WORDS"), (70, "two-WORDS"), (70, "two")]
    contamination_df = measure_contamination(
        corpus(rows), frame(items, BENCHMARK_SCHEMA), rule
    ).drop("spans")
    assert_rows_equal(
        contamination_df,
        [
            (doc_id, *brute_force_contamination(text, items, rule))
            for doc_id, text in rows
        ],
    )


def test_drops_only_documents_with_ten_word_overlap(corpus, frame):
    item_words = generate_text(30, "item").split()
    clean_rows = [*edge_case_rows(), (1, " ".join(item_words[4:13]))]
    contaminated_row = (2, f"{huge_prose()} {' '.join(item_words[4:14])}")
    assert_rows_equal(
        drop_contaminated(
            corpus([*clean_rows, contaminated_row]),
            frame([(1, " ".join(item_words))], BENCHMARK_SCHEMA),
        ),
        corpus(clean_rows),
    )


def test_false_positive_rate_is_low_with_ten_million_shingles(spark, medium_dir):
    documents_df = read_table(spark, medium_dir, "documents")
    unrelated_shingles_df = spark.range(10_000_000).selectExpr(
        "xxhash64(id) AS shingle", "3 AS width"
    )
    n_positions = sum(len(normalized_words(row.text)) for row in documents_df.collect())
    assert (
        find_candidate_positions(documents_df, unrelated_shingles_df).count()
        < n_positions / 500
    )


def test_undersized_prefilter_has_no_false_negatives(spark):
    df = spark.range(100_000).select("id", xxhash64("id").alias("hash"))
    candidate_ids = {
        row.id
        for row in sift(
            df, df.filter("id < 4096"), "hash", 4_096, max_bytes=0
        ).collect()
    }
    assert candidate_ids >= set(range(4_096)) and len(candidate_ids) < 4_096 + 960


def test_empty_tables(corpus, frame):
    assert_rows_equal(
        measure_contamination(corpus([(1, "a b")]), frame([], BENCHMARK_SCHEMA)),
        [(1, 2, 0, [], [])],
    )
    assert (
        measure_contamination(corpus([]), frame([(1, "a b")], BENCHMARK_SCHEMA)).count()
        == 0
    )


def test_job_matches_reference_sql(spark, small_dir):
    assert_job_matches_sql(queries.benchmark_contamination, spark, small_dir)
