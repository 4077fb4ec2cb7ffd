"""Tests for descriptive statistics on small synthetic cohorts."""

from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from wardline.operators import descriptive


def test_baseline_table_uses_nearest_value_quartiles_and_keeps_empty_strata(frame):
    cohort = frame(
        [(0, 1, 1), (0, 2, 0), (0, 3, None), (0, 4, 0), (0, None, 1)],
        "arm int, age int, flag int",
    )
    labels = {0: "A", 1: "B"}
    table = descriptive.format_baseline_table(
        descriptive.baseline_characteristics(cohort, "arm", labels, ["age"], ["flag"]),
        labels,
    )
    assert list(map(tuple, table.collect())) == [
        (1, "patients", "5", "5", "0"),
        (2, "age", "2.5 [2.0-3.0]", "2.5 [2.0-3.0]", None),
        (3, "flag", "2 (40.0%)", "2 (40.0%)", "0 (0.0%)"),
    ]


def test_describe_matches_numpy(frame):
    values = np.random.default_rng(0).integers(-5, 400, 50)
    frequencies = frame(
        [*Counter(values.tolist()).items(), (None, 7)], "value int, frequency bigint"
    )
    quartiles = np.quantile(values, [0.25, 0.5, 0.75])
    expected = (
        57,
        50,
        values.mean(),
        values.std(ddof=1),
        values.min().item(),
        *quartiles,
        values.max().item(),
    )
    assert_rows_equal(descriptive.describe_frequencies(frequencies), [expected])


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(None, 2)], (2, 0, *[None] * 7)),
        ([(4, 1)], (1, 1, 4.0, None, 4, 4.0, 4.0, 4.0, 4)),
    ],
)
def test_describe_with_too_few_values(frame, rows, expected):
    assert_rows_equal(
        descriptive.describe_frequencies(frame(rows, "value int, frequency bigint")),
        [expected],
    )


def test_histogram_bin_edges(frame):
    cohort = frame(
        [(0.0, 3), (0.3, 3), (0.9, 3), (5.9, 3), (6.0, 3), (None, 3)],
        "spread double, constant int",
    )
    bins = descriptive.histograms(cohort, ["spread", "constant"]).collect()
    assert len(bins) == 40
    assert_rows_equal(
        [row for row in bins if row.patients],
        [
            ("spread", 1, 0.0, 0.3, 1),
            ("spread", 2, 0.3, 0.6, 1),
            ("spread", 4, 0.9, 1.2, 1),
            ("spread", 20, 5.7, 6.0, 2),
            ("constant", 11, 3.0, 3.05, 6),
        ],
    )


def test_level_counts_sorts_numbers_numerically_and_strings_lexicographically(frame):
    df = frame([(10, "10"), (9, "9"), (9, None)], "number int, text string")
    expected = [("number", 1, "9", 2), ("number", 2, "10", 1)]
    expected += [("text", 0, None, 1), ("text", 1, "10", 1), ("text", 2, "9", 1)]
    assert_rows_equal(descriptive.level_counts(df, ["number", "text"]), expected)


def test_drug_use_includes_diseases_with_no_patients(frame):
    cohort = frame(
        [(1, 0, 1, 2), (1, 0, 0, 0), (0, 0, 1, 3)],
        "common int, rare int, drug int, score int",
    )
    drug_use = descriptive.drug_use_by_disease(
        cohort, ["common", "rare"], ["drug"], "score"
    )
    assert_rows_equal(
        drug_use, [("common", 3, 2, 1, 0, 2), ("rare", 3, 0, 0, None, None)]
    )
