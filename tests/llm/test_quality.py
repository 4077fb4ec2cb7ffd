import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest
import xxhash
from pyspark.sql.functions import length, lit

from tests.compare import assert_rows_equal
from tests.llm.samples import (
    assert_job_matches_sql,
    huge_prose,
    make_near_duplicate,
    edge_case_rows,
    generate_text,
)
from wardline.llm import queries
from wardline.llm.quality import (
    QualityThresholds,
    assess_quality,
    deduplicate_profiles,
    filter_by_quality,
    profile_texts,
)
from wardline.llm.shuffles import BROADCAST_BYTES
from wardline.llm.statements import load_query

DOCUMENT_SCHEMA = "doc_id long, text string, source string, n_chars long"


def measures(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def spark_hash(*values):
    seed = 42
    for value in values:
        encoded = (
            value.encode()
            if isinstance(value, str)
            else value.to_bytes(8, "little", signed=True)
        )
        seed = xxhash.xxh64_intdigest(encoded, seed)
    return seed - (seed >> 63 << 64)


def reference_cleaned_texts(rows, host):
    """Map each of a host's texts to its boilerplate-free version, processing texts in document ID order."""
    texts = list(
        dict.fromkeys(text for _, text, source in sorted(rows) if source == host)
    )

    def normalize_line(line):
        return re.sub("[0-9]+", "0", " ".join(line.lower().split()))

    texts_by_line = defaultdict(list)
    originals = set()
    seen_hashes = set()
    for text in texts:
        words = text.split()
        trigram_hashes = [
            spark_hash(*words[start : start + 3]) for start in range(len(words) - 2)
        ]
        sketch = set(
            sorted(
                spark_hash(spark_hash(host), *pair)
                for pair in zip(trigram_hashes, trigram_hashes[2:])
            )[:32]
        )
        if len(sketch & seen_hashes) <= 0.67 * len(sketch):
            originals.add(text)
        seen_hashes |= sketch
        for line in set(map(normalize_line, text.split("\n"))) - {""}:
            texts_by_line[line].append(text)

    def should_remove(line, text):
        matching_texts = texts_by_line[normalize_line(line)]
        n_originals = len(originals.intersection(matching_texts))
        is_boilerplate = len(matching_texts) > 5 and (
            len(matching_texts) > 0.05 * len(texts) or n_originals > 10
        )
        return is_boilerplate and not (
            text == matching_texts[0]
            and n_originals <= max(5, 0.02 * len(matching_texts))
        )

    return {
        text: "\n".join(
            line for line in text.split("\n") if not should_remove(line, text)
        )
        for text in texts
    }


def generate_article(n_lines, seed):
    return "\n".join(
        generate_text(30, f"{seed} {line_number}") for line_number in range(n_lines)
    )


def make_documents_df(frame, rows):
    return frame(
        [(doc_id, text, source, len(text)) for doc_id, text, source in rows],
        DOCUMENT_SCHEMA,
    )


def test_quality_metrics_for_edge_case_rows(corpus):
    rows = [
        *edge_case_rows(),
        (1, "a b c a b c d\n\n\na b\na b\r\n#<>"),
        (2, "x " * 500),
        (3, "one two"),
    ]
    rows.append((4, huge_prose() + huge_prose()[:500_000]))
    assessed_df = assess_quality(
        corpus(rows).withColumn("source", lit(None).cast("string"))
    )
    assert_rows_equal(
        assessed_df.select(assessed_df.columns[:6]),
        [(doc_id, *measures(text or "")) for doc_id, text in rows],
    )


def test_removes_boilerplate_per_host_and_drops_depleted_documents(frame):
    notice = generate_text(80, "notice")
    rows = [
        (i, f"{generate_text(90, i)}\n\n  Page {i}  OF 12\n{notice}", "a")
        for i in range(6)
    ]
    rows += [
        (6, f"{notice}\n{generate_text(20, 6)}", "a"),
        (7, f"{notice}\npage 1 of 2", "b"),
        (8, f"{notice}\n", None),
    ]
    expected = [(i, f"{generate_text(90, i)}\n", "a") for i in range(6)] + rows[7:]
    assert_rows_equal(
        filter_by_quality(make_documents_df(frame, rows)),
        make_documents_df(frame, expected),
    )
    depleted_df = assess_quality(make_documents_df(frame, rows)).filter("depleted")
    assert_rows_equal(
        depleted_df.select("doc_id", "base_failed", "kept", "n_removed_words"),
        [(6, False, False, 80)],
    )


def test_exact_duplicates_and_rare_lines_are_not_boilerplate(frame):
    rows = [(i, generate_text(60, "copy"), "a") for i in range(30)] * 2
    rows += [
        (100 + i, f"{generate_text(60, i)}\n{'a rare line' if i < 6 else ''}", "b")
        for i in range(130)
    ]
    assert_rows_equal(
        filter_by_quality(make_documents_df(frame, rows)),
        make_documents_df(frame, rows),
    )


def test_removes_footer_shared_by_small_fraction_of_large_host(frame):
    footers = (
        ["on one percent"] * 20 + ["on four percent"] * 80 + ["above the ceiling"] * 11
    )
    clean = [
        (i, generate_text(60, i) + "\nat the ceiling" * (i >= 1_990), "a")
        for i in range(2_000)
    ]
    rows = [
        (i, f"{text}\n{footer}", host)
        for (i, text, host), footer in zip(clean, footers)
    ] + clean[len(footers) :]
    assert_rows_equal(
        filter_by_quality(make_documents_df(frame, rows)),
        make_documents_df(frame, clean),
    )


@pytest.mark.parametrize(("n_lines", "n_edits"), [(2, 1), (12, 10)])
def test_removes_only_footer_from_near_duplicates_on_large_host(
    frame, n_lines, n_edits
):
    original = generate_article(n_lines, "line")
    texts = [
        original,
        *(make_near_duplicate(original, n_edits, i) for i in range(70)),
        *(generate_text(60, i) for i in range(2_000)),
    ]
    clean = [(i, text, None) for i, text in enumerate(texts)]
    documents_df = make_documents_df(
        frame,
        [(i, text + "\na common footer" * (i < 90), host) for i, text, host in clean],
    )
    assert_rows_equal(filter_by_quality(documents_df).drop("n_chars"), clean)
    with duckdb.connect() as connection:
        sql_rows = (
            connection.register("documents", documents_df.toArrow())
            .sql(load_query("quality_rules"))
            .fetchall()
        )
    assert_rows_equal(
        assess_quality(documents_df).drop("removed_lines", "text_id"), sql_rows
    )


def test_keeps_first_near_duplicate_regardless_of_host_size(frame):
    original = generate_article(12, "original")
    rows = []
    expected = []
    for n_duplicates, n_others in [(5, 0), (5, 12), (5, 100), (40, 60), (3_000, 500)]:
        host, footer = (
            f"{n_duplicates} in {n_others}",
            "\na footer of the whole host" * bool(n_others),
        )
        unique_rows = [
            (0, original, host),
            *((-i, generate_text(60, i), host) for i in range(1, n_others + 1)),
        ]
        duplicates = [
            (i, make_near_duplicate(original, 1 + i % 7 * (n_duplicates > 5), i), host)
            for i in range(1, n_duplicates + 1)
        ]
        rows += [
            (doc_id, text + footer, host)
            for doc_id, text, _ in unique_rows + duplicates
        ]
        expected += unique_rows
    filtered_df = filter_by_quality(make_documents_df(frame, rows))
    assert_rows_equal(
        filtered_df.filter("doc_id <= 0 OR text LIKE '%footer%'"),
        make_documents_df(frame, expected),
    )


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 0])
def test_quality_filter_matches_brute_force(frame, configure, broadcast_bytes):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng, rows = random.Random(3), []
    doc_ids = iter(rng.sample(range(5_000), 5_000))
    for host, n_docs in {"tiny": 5, "small": 14, "medium": 110, "large": 600}.items():
        notices, texts = [
            generate_text(rng.choice([3, 20, 90]), f"notice {i}") for i in range(12)
        ], []
        for i in range(n_docs):
            lines = [
                generate_text(rng.randint(5, 45), f"{host} {i} {line}")
                for line in range(rng.randint(1, 5))
            ]
            sampled_notices = [
                notice
                for rank, notice in enumerate(notices, 2)
                if rng.random() < rank**-1.8
            ]
            lines += [
                f"{rng.choice([str.title, str])(notice)} \t{i}\r\n"
                for notice in sampled_notices
            ]
            duplicate = make_near_duplicate(
                rng.choice(texts[:4] or lines), rng.choice([0, 1, 3, 9]), i
            )
            texts.append(
                duplicate
                if rng.random() < 0.3
                else "\n".join(rng.sample(lines, len(lines)))
            )
        rows += [(next(doc_ids), text, host) for text in texts]
    cleaned = {
        host: reference_cleaned_texts(rows, host)
        for host in {host for _, _, host in rows}
    }
    passing_rows = [
        row
        for row in rows
        if (metrics := measures(row[1]))[0] >= max(50, 2 * metrics[4])
    ]
    retained_rows = [
        row
        for row in passing_rows
        if 2 * len(cleaned[row[2]][row[1]].split()) >= len(row[1].split())
    ]
    expected = [
        (doc_id, cleaned[host][text], host) for doc_id, text, host in retained_rows
    ]
    assert 100 < len(expected) < len(passing_rows) - 50
    thresholds = QualityThresholds(broadcast_bytes=broadcast_bytes)
    assert_rows_equal(
        filter_by_quality(make_documents_df(frame, rows), limits=thresholds),
        make_documents_df(frame, expected),
    )


def test_sketch_detects_duplicates_at_80_percent_similarity_without_false_positives(
    frame,
):
    # Eight edits change up to 40 of 356 shingles, giving a Jaccard similarity of 0.8.
    originals = [(i, generate_article(12, i), "a") for i in range(1_000)]
    duplicates = [
        (1_000 + i, make_near_duplicate(text, 8, i), host)
        for i, text, host in originals
    ]
    detected = (
        deduplicate_profiles(
            profile_texts(make_documents_df(frame, originals + duplicates))
        )
        .filter("is_near_copy")
        .collect()
    )
    assert len(detected) >= 995 and min(row.first_id for row in detected) >= 1_000


def test_preserves_extra_columns_and_handles_empty_input(corpus):
    documents_df = corpus(edge_case_rows()).withColumn("source", lit("a"))
    assert_rows_equal(
        filter_by_quality(documents_df), documents_df.filter(length("text") > 100)
    )
    assert filter_by_quality(documents_df.limit(0)).count() == 0


def test_job_matches_reference_sql(spark, small_dir):
    assert_job_matches_sql(queries.quality_rules, spark, small_dir)
