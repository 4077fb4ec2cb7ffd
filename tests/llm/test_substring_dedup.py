import hashlib
import math
import random
import re
from itertools import accumulate
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.samples import edge_case_rows, generate_text, read_table_rows
from wardline.llm import queries
from wardline.llm.loser_tree import merge_runs
from wardline.llm.substring_dedup import _DedupSteps, remove_repeated_substrings


def brute_force_dedup(rows, width):
    documents = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, text in sorted(documents, key=lambda row: -row[1]):
        min_rank_by_window.update(
            (text[start : start + width], rank)
            for start in range(len(text) - width + 1)
        )
    for doc_id, rank, text in documents:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if min_rank_by_window[text[start : start + width]] < rank:
                removal_mask[start : start + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_brute_force(corpus, rows, width, **options):
    result = remove_repeated_substrings(corpus(rows), width, **options).collect()
    actual = [
        (i, size, list(map(tuple, spans)), bytes(deduped))
        for i, size, spans, deduped in result
    ]
    assert_rows_equal(actual, brute_force_dedup(rows, width))


def shares(strings):
    return [len(commonprefix(pair)) for pair in zip([b"", *strings], strings)]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(*[st.sampled_from(b"\x00a\xff")] * 4).map(bytes)).map(
            sorted
        ),
        max_size=9,
    )
)
def test_loser_tree_returns_sorted_order_and_common_prefix_lengths(runs):
    strings = sum(runs, [])
    bounds = [0, *accumulate(map(len, runs))]
    order, lcp_lengths = merge_runs(strings, sum(map(shares, runs), []), bounds)
    assert sorted(order) == list(range(len(strings)))
    assert [strings[index] for index in order] == sorted(
        strings
    ) and lcp_lengths == shares(sorted(strings))


def test_loser_tree_reads_common_prefix_only_during_initialization():
    read_offsets = []

    class TrackedBytes(bytes):
        def __getitem__(self, index):
            read_offsets.append(getattr(index, "start", index))
            return super().__getitem__(index)

    runs = [
        [b"a common prefix %03d" % i for i in range(run_index, 400, 4)]
        for run_index in range(4)
    ]
    merge_runs(
        list(map(TrackedBytes, sum(runs, []))),
        sum(map(shares, runs), []),
        range(0, 401, 100),
    )
    # Each of the three initial comparisons reads one byte and then the remainder from both strings.
    assert sum(offset < len(b"a common prefix ") for offset in read_offsets) == 3 * 4


@pytest.mark.parametrize(("width", "hot_seed_count"), [(50, 20_000), (50, 3), (9, 40)])
def test_concatenated_fragments_match_brute_force(corpus, width, hot_seed_count):
    rng = random.Random(width)
    sources = [
        generate_text(60, 1),
        "a" * 300,
        "ab" * 150,
        "\x00" * 200,
        "é漢" * 80,
        "".join(rng.choices("a\x00", k=400)),
    ]

    def sample_fragment():
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(1, 3 * width)]

    rows = [
        (
            rng.choice([None, *range(-20, 90)]),
            "".join(sample_fragment() for _ in range(i % 6)),
        )
        for i in range(150)
    ]
    assert_matches_brute_force(
        corpus, rows, width, block_bytes=3_000, hot_seed_count=hot_seed_count
    )


def test_handles_edge_case_rows_and_minimum_match_length(corpus):
    passage = "".join(map(chr, range(48, 98)))
    rows = [
        *edge_case_rows(),
        (1, passage),
        (2, f"!{passage}!"),
        (3, passage[:49]),
        (4, passage[49:]),
        (5, passage * 2),
    ]
    rows += [
        (950, generate_text(30_000, "long")[7:] + "!"),
        (10, "z" * 100_000),
        (11, "z" * 80_000 + "y"),
    ]
    assert_matches_brute_force(corpus, rows, 50)


def run_single_block_exchange(rows, width, hot_seed_count, suffixes_per_sort):
    """Run the five dedup steps on one block; return the rows and the byte size of the suffix runs to shuffle."""
    steps = _DedupSteps(width, 1, hot_seed_count, suffixes_per_sort)
    block = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text.encode(), "block": 0} for doc_id, text in rows]
    )
    runs = steps.sort_suffixes(block, steps.find_shared_seeds(steps.count_seeds(block)))
    result = map(
        dict.values, steps.remove_repeats(block, steps.merge_suffixes(runs)).to_pylist()
    )
    return [
        (i, size, [tuple(span.values()) for span in spans], deduped)
        for i, size, spans, deduped in result
    ], runs.nbytes


@settings(max_examples=300, deadline=None, database=None)
@given(
    rows=st.lists(
        st.tuples(st.integers(0, 3), st.text("ab", min_size=6, max_size=25)),
        min_size=1,
        max_size=6,
    ),
    copies=st.integers(1, 4),
    hot_seed_count=st.integers(2, 20),
)
def test_hot_substrings_repeated_within_documents_match_brute_force(
    rows, copies, hot_seed_count
):
    rows = [(doc_id, text * copies) for doc_id, text in rows]
    assert_rows_equal(
        run_single_block_exchange(rows, 6, hot_seed_count, 16)[0],
        brute_force_dedup(rows, 6),
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(i, generate_text(100, "hot")) for i in range(500)],
        [(1, "ab" * 100_000), (0, "ba" * 25)],
    ],
)
def test_hot_substring_shuffle_is_smaller_than_input(rows):
    actual, shuffle_bytes = run_single_block_exchange(rows, 50, 100, 65_536)
    assert_rows_equal(actual, brute_force_dedup(rows, 50))
    assert shuffle_bytes < sum(len(text) for _, text in rows) / 4


def test_handles_empty_input_and_texts_shorter_than_window(corpus):
    assert_matches_brute_force(corpus, [], 50)
    assert_matches_brute_force(corpus, [(1, None), (2, "short"), (3, "short")], 50)


def test_job_matches_brute_force_and_shuffles_texts_once(spark, small_dir):
    expected = brute_force_dedup(
        read_table_rows(small_dir, "documents", "doc_id", "text"), 50
    )
    result_df = queries.repeated_substrings(spark, small_dir)
    expected_summaries = [
        (i, n, n - len(deduped), len(spans), hashlib.sha256(deduped).hexdigest())
        for i, n, spans, deduped in expected
    ]
    assert_rows_equal(result_df, expected_summaries)
    assert (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )
