import random
import re

import pytest
from pyspark.sql.functions import array, col, explode

from tests.compare import assert_rows_equal
from tests.llm.samples import assert_job_matches_sql, get_executed_plan
from wardline.llm import bloom_cascade, queries
from wardline.llm.url_filter import classify_urls

PAGES = "page_id long, url string, host string"
RULES = "host string, path string, verdict string"
# Each case is an input URL followed by the expected host, path, rule, verdict and blocked domain.
CASES = [
    (
        "https://WWW.Example.ORG/es/a?b#c",
        "www.example.org",
        "/es/a",
        "example.org/es/",
        "block",
        None,
    ),
    (
        "http://example.org/en/12",
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
        None,
    ),
    ("http://example.org/EN/12", "example.org", "/EN/12", "org/", "allow", None),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow", None),
    ("http://example.org?next=/es/", "example.org", "", None, "allow", None),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow", None),
    ("x://com/de/://org/", "com", "/de/://org/", "com/de/", "block", None),
    ("http://a.bad.com/fr/", "a.bad.com", "/fr/", "com/fr/", "allow", "bad.com"),
    ("http://a.bad.com#/fr/", "a.bad.com", "", None, "block", "bad.com"),
    ("http://me@Bad.com.:8080/", "me@bad.com.:8080", "/", None, "block", "bad.com"),
    ("http://bad.com@good.net/", "bad.com@good.net", "/", None, "allow", None),
    ("http://tie.net/x", "tie.net", "/x", "tie.net", "block", None),
    (
        "http://É" + ".a" * 5_000 + ".org/\n",
        "É" + ".a" * 5_000 + ".org",
        "/\n",
        "org/",
        "allow",
        None,
    ),
    (
        "http://example.org/es/" + "é" * 2**21,
        "example.org",
        "/es/" + "é" * 2**21,
        "example.org/es/",
        "block",
        None,
    ),
    ("example.org/es/", "", "", None, "allow", None),
    ("", "", "", None, "allow", None),
    (None, "", "", None, "allow", None),
]


@pytest.mark.parametrize("max_cascade_bytes", [bloom_cascade.MAX_CASCADE_BYTES, 0])
def test_longest_matching_rule_takes_precedence_over_domain_blocklist(
    frame, max_cascade_bytes
):
    edge_case_rules = [
        ("TIE.net", None, "allow"),
        ("tie.net", "", "block"),
        (None, "/", "block"),
        ("org", "/EN", None),
    ]
    rules_df = frame([*queries.URL_RULES * 2, *edge_case_rules], RULES)
    blocklist_df = frame([("bad.com",), (None,)], "host string")
    pages_df = frame([(None, case[0], "extra") for case in CASES * 2], PAGES)
    assert_rows_equal(
        classify_urls(pages_df, rules_df, blocklist_df, max_cascade_bytes),
        [(None, *case[1:]) for case in CASES * 2],
    )


def test_output_supports_filters_and_joins_on_every_column(frame):
    pages_df = frame(
        [(page_id, case[0], "extra") for page_id, case in enumerate(CASES[:11])], PAGES
    )
    classified_df = classify_urls(
        pages_df, frame(queries.URL_RULES, RULES), frame([("bad.com",)], "host string")
    )
    rows = classified_df.collect()
    for column, value in rows[7].asDict().items():
        expected = [row for row in rows if row[column] == value]
        assert_rows_equal(classified_df.filter(col(column) == value), expected)
        assert_rows_equal(
            classified_df.join(
                frame([(value,)], classified_df.select(column).schema), column
            ).select(classified_df.columns),
            expected,
        )
        assert_rows_equal(
            classified_df.filter(col(column).isNull()),
            [row for row in rows if row[column] is None],
        )


def test_million_domain_blocklist_matches_set_lookup(spark, frame):
    rng = random.Random(0)
    blocklist = {f"s{i}.{('com', 'org')[i % 2]}" for i in range(0, 3_000_000, 3)}
    blocklist_df = spark.range(0, 3_000_000, 3).selectExpr(
        "concat('s', id, if(id % 2 = 0, '.com', '.org')) AS host"
    )
    pages, expected = [], []
    for page_id in range(60_000):
        site = rng.choice(["example", *3 * [f"s{rng.randrange(3_000_000)}"]])
        labels = [
            *rng.sample(["www", "m"], rng.randint(0, 2)),
            site,
            rng.choice(["com", "org"]),
        ]
        host, path = ".".join(labels), rng.choice(
            ["", "/", "/es/", "/en/1", "/en/21", "/fr/a", "/de/", "/de"]
        )
        suffixes = [".".join(labels[start:]) for start in range(len(labels))]
        matching_rules = {
            h + p: verdict
            for h, p, verdict in queries.URL_RULES
            if h in suffixes and path.startswith(p)
        }
        rule = max(matching_rules, key=len, default=None)
        domain = max(blocklist.intersection(suffixes), default=None)
        pages.append((page_id, f"https://{host.title()}{path}?x", None))
        expected.append(
            (
                page_id,
                host,
                path,
                rule,
                matching_rules.get(rule, "block" if domain else "allow"),
                domain,
            )
        )
    classified_df = classify_urls(
        frame(pages, PAGES), frame(queries.URL_RULES, RULES), blocklist_df
    )
    assert "Join" not in get_executed_plan(classified_df)
    assert_rows_equal(classified_df, expected)


def test_empty_tables(frame):
    assert classify_urls(frame([], PAGES), frame(queries.URL_RULES, RULES)).count() == 0
    assert (
        classify_urls(frame([(1, "http://a.org/", None)], PAGES), frame([], RULES))
        .first()
        .verdict
        == "allow"
    )


def test_bloom_cascade_eliminates_false_positives(spark):
    universe_df = spark.range(60_000, numPartitions=2).select(
        "id", col("id").cast("string").alias("key")
    )
    cascade = bloom_cascade.build_cascade(universe_df.filter("id % 7 = 0"), universe_df)
    assert len(cascade.levels) >= 3
    matches_df = cascade.with_matches(
        universe_df.select(array("key").alias("keys"))
    ).select(explode("matches"))
    assert_rows_equal(matches_df, [(str(key),) for key in range(0, 60_000, 7)])


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_job_blocks_blocklisted_sites_under_every_domain_suffix(spark, request, folder):
    pages = queries.url_verdicts(spark, request.getfixturevalue(folder)).collect()
    blocklist_pattern = re.compile(
        r"(^|\.)(ads-track|adult-x|casino-win|cheap-pills|free-bets|spam-farm)\."
    )
    fallback_verdicts = {
        (bool(blocklist_pattern.search(page.host)), page.verdict)
        for page in pages
        if page.rule is None
    }
    assert fallback_verdicts == {(True, "block"), (False, "allow")}


def test_job_matches_reference_sql_without_join_or_shuffle(spark, medium_dir):
    assert_job_matches_sql(queries.url_verdicts, spark, medium_dir)
    plan = get_executed_plan(queries.url_verdicts(spark, medium_dir))
    assert "Join" not in plan and "Exchange" not in plan
