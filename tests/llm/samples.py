"""Synthetic test data generators and helpers for reading the sample corpus."""

import random
import re
from functools import cache

import duckdb
import pyarrow.parquet as pq

from tests.compare import assert_rows_equal
from wardline.llm.statements import load_query


def generate_text(n_words, seed):
    """Generate `n_words` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


@cache
def huge_prose():
    """Generate over 3 MB of random text, with 50 words per line."""
    rng = random.Random(0)
    vocabulary = generate_text(20_000, "huge").split()
    return "\n".join(" ".join(rng.choices(vocabulary, k=50)) for _ in range(10_500))


def make_near_duplicate(text, n_edits, seed):
    """Return `text` with `n_edits` random word replacements."""
    rng = random.Random(seed)
    lines = [line.split() for line in text.split("\n")]
    for edit in range(n_edits):
        line = rng.choice(list(filter(None, lines)))
        line[rng.randrange(len(line))] = generate_text(1, f"{seed} {edit}")
    return "\n".join(map(" ".join, lines))


def normalized_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def edge_case_rows():
    """Return rows with nulls, blanks, a long text, duplicate rows and ids, and characters of every UTF-8 byte length."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n "),
        (None, generate_text(70, "no id")),
        (None, None),
        (903, generate_text(60, "twice")),
        (903, generate_text(60, "twice")),
        (903, generate_text(60, "same id")),
        (904, generate_text(30_000, "long")),
        (-5, "İstanbul ΟΔΟΣ e\u0301 漢字 🙂\u00a0x\x00y"),
    ]


def read_table_rows(data_dir, name, *columns):
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_job_matches_sql(job, spark, data_dir):
    """Assert that the job returns the same columns and rows as the SQL query of the same name."""
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "benchmark"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(load_query(job.__name__))
        actual = job(spark, data_dir)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())
