import random
import re

import pytest

from tests.compare import assert_rows_equal
from tests.llm.samples import (
    normalized_words,
    huge_prose,
    make_near_duplicate,
    edge_case_rows,
    get_executed_plan,
    generate_text,
    read_table_rows,
)
from wardline.llm import queries
from wardline.llm.license_notices import KEY_PHRASES, NOTICES
from wardline.llm.license_scan import match_templates, scan_licenses
from wardline.llm.shuffles import BROADCAST_BYTES

TEMPLATE_SCHEMA = "label string, text string"
MATCH_COLUMNS = (
    "row_key.doc_id",
    "start",
    "end",
    "template.label",
    "containment",
    "quotes",
)


def find_exact_matches(words, phrase, positions):
    return [
        position
        for position in positions
        if words[position : position + len(phrase)] == phrase
    ]


def brute_force_template_matches(rows, templates, min_containment):
    for doc_id, words in ((doc_id, normalized_words(text)) for doc_id, text in rows):
        for label, phrase in (
            (label, normalized_words(text)) for label, text in templates
        ):
            stride = next(2**power for power in range(3, 30) if 2**power >= len(phrase))
            for start in range(0, len(words), stride):
                block = words[start : start + 2 * stride]
                if (
                    containment := len(set(block) & set(phrase)) / len(set(phrase))
                ) >= min_containment:
                    first_stride = range(start, start + stride)
                    yield doc_id, start, start + len(
                        block
                    ), label, containment, find_exact_matches(
                        words, phrase, first_stride
                    )


@pytest.mark.parametrize(
    ("containment", "broadcast_bytes"),
    [(0.8, BROADCAST_BYTES), (1, BROADCAST_BYTES), (0.55, 0)],
)
def test_prefilters_have_no_false_negatives(
    corpus, frame, containment, broadcast_bytes
):
    rng = random.Random(2)

    def make_text(length):
        words = rng.choices(range(1, 41), [1 / rank for rank in range(1, 41)], k=length)
        return "".join(
            rng.choice("wW") + str(word) + rng.choice(" ,\n-") for word in words
        )

    templates = [
        (f"t{length}", make_text(length))
        for length in (1, 2, 3, 5, 8, 9, 12, 16, 17, 40)
    ]
    rows = [(i, make_text(rng.randint(0, 150))) for i in range(30)]
    rows += [
        (30 + i, make_text(3 * i) + template + make_text(i % 3))
        for i, (_, template) in enumerate(templates * 2)
    ]
    edge_case_templates = [
        templates[3],
        (None, "w1"),
        ("no text", None),
        ("no words", "?!"),
    ]
    templates_df = frame(templates + edge_case_templates, TEMPLATE_SCHEMA)
    matches_df = match_templates(
        corpus(rows + rows[:3]), templates_df, containment, broadcast_bytes
    )
    assert_rows_equal(
        matches_df.select(*MATCH_COLUMNS),
        brute_force_template_matches(rows, templates, containment),
    )


def test_detects_reworded_notices_and_distinguishes_similar_licenses(corpus, frame):
    cases = {
        "# Permission is granted, free\n# of charge, to any person\n# obtaining a copy of the software": [
            "mit"
        ],
        "under the terms of the MIT/X11 license": ["mit"],
        "version 3 of the GNU General Public License": ["gpl", "gpl-3"],
        "the GNU Lesser General Public License, version 2.1": ["lgpl", "lgpl-2"],
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
        "Licensed under CC BY 4.0. All rights reserved.": [
            "all-rights-reserved",
            "cc-by",
        ],
        f"all {generate_text(20, 1)} rights {generate_text(20, 2)} reserved": [],
    }
    rows = [
        (i, f"{generate_text(8, i)}\n{text}\n{generate_text(30, i)}")
        for i, text in enumerate(cases)
    ]
    results = (
        scan_licenses(corpus(rows), frame(NOTICES, TEMPLATE_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.labels for row in results] == list(cases.values())
    assert [row.score for row in results] == pytest.approx([13 / 15, 1, 1, 1, 1, 1, 0])


def test_supports_full_license_text_as_template(corpus, frame):
    license_text = generate_text(5_000, "terms")
    texts = [
        license_text,
        make_near_duplicate(license_text, 400, 1),
        make_near_duplicate(license_text, 2_500, 2),
        generate_text(20_000, 3),
        "short",
    ]
    rows = [
        (i, f"{generate_text(3_000 * i, i)} {text}") for i, text in enumerate(texts)
    ]
    matches = (
        match_templates(corpus(rows), frame([("long", license_text)], TEMPLATE_SCHEMA))
        .select(*MATCH_COLUMNS)
        .collect()
    )
    assert_rows_equal(
        matches, brute_force_template_matches(rows, [("long", license_text)], 0.8)
    )
    assert {row.doc_id for row in matches} == {0, 1}


def test_edge_case_rows(corpus, frame):
    huge_row = (1, f"cc by nc {huge_prose()} " + "CC-BY-NC " * 5_000)
    rows = [
        *edge_case_rows(),
        huge_row,
        (None, "cc by nc"),
        (2, "cc by nc"),
        (2, "cc by nc"),
        (2, "nc by cc"),
    ]
    results_df = scan_licenses(corpus(rows), frame(KEY_PHRASES, TEMPLATE_SCHEMA))
    expected = []
    for doc_id, words in ((doc_id, normalized_words(text)) for doc_id, text in rows):
        positions = find_exact_matches(
            words, normalized_words("cc by nc"), range(len(words))
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(positions),
                min(positions, default=None),
                max(positions, default=None),
            )
        )
    summary_exprs = (
        "nvl(array_max(findings.n_quotes), 0)",
        "array_min(findings.first_quote)",
        "array_max(findings.last_quote)",
    )
    assert_rows_equal(
        results_df.selectExpr("doc_id", "n_words", *summary_exprs), expected
    )


def test_empty_tables(corpus, frame):
    assert scan_licenses(corpus([]), frame(NOTICES, TEMPLATE_SCHEMA)).count() == 0
    assert_rows_equal(
        scan_licenses(corpus([(1, "a b")]), frame([], TEMPLATE_SCHEMA)),
        [(1, 2, [], [], 0.0)],
    )


def test_job_finds_all_key_phrases_without_python_udfs(spark, medium_dir):
    expected = []
    for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text"):
        words = normalized_words(text)
        matches_by_label = {
            label: find_exact_matches(
                words, normalized_words(phrase), range(len(words))
            )
            for label, phrase in sorted(KEY_PHRASES)
        }
        positions = sum(matches_by_label.values(), [])
        labels = ",".join(filter(matches_by_label.get, matches_by_label))
        expected.append(
            (
                doc_id,
                len(words),
                len(positions),
                min(positions, default=None),
                max(positions, default=None),
                labels,
            )
        )
    findings_df = queries.license_findings(spark, medium_dir)
    rows = findings_df.collect()
    assert_rows_equal([row[:6] for row in rows], expected)
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert any("gpl-3" in row.labels for row in rows) and not re.search(
        "Python|Arrow|NestedLoop", get_executed_plan(findings_df)
    )
