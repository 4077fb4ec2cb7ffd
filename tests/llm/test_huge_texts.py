"""Tests on multi-megabyte texts for operators whose own tests only cover shorter inputs."""

import pytest

from tests.compare import assert_rows_equal
from tests.llm.samples import huge_prose
from tests.llm.test_simhash import fingerprint
from wardline.llm import queries
from wardline.llm.packing import assemble_sequences
from wardline.llm.simhash import near_duplicate_groups
from wardline.llm.substring_dedup import remove_repeated_substrings
from wardline.llm.token_counts import count_tokens
from wardline.llm.warc import read_archives, write_archives


@pytest.fixture(scope="module")
def huge(corpus):
    assert len(huge_prose()) > 3_000_000
    return corpus([(1, huge_prose())], partitions=1)


def test_token_counts(huge, library_ids):
    tokenizer_name = queries.COUNTING_TOKENIZER
    assert count_tokens(huge, tokenizer_name).first().n_tokens == len(
        library_ids(tokenizer_name, huge_prose())
    )


def test_packing(huge, library_ids):
    expected_ids = [*library_ids(queries.PACKING_TOKENIZER, huge_prose()), 1]
    pieces_df = queries.training_pieces(huge)
    packed = b"".join(
        row.ids for row in sorted(assemble_sequences(pieces_df, pad_id=7).collect())
    )
    assert memoryview(packed).cast("I").tolist() == expected_ids + [7] * (
        -len(expected_ids) % 2048
    )


def test_warc_round_trip(spark, huge, tmp_path):
    write_archives(
        huge.selectExpr(
            "doc_id AS page_id", "'http://example.org/' AS url", "text AS html"
        ),
        str(tmp_path),
    )
    assert read_archives(spark, str(tmp_path)).first().payload == huge_prose().encode()


def test_fingerprints(huge):
    assert near_duplicate_groups(huge).first().fingerprint % 2**64 == fingerprint(
        huge_prose()
    )


def test_repeated_substrings(corpus):
    text, line = huge_prose(), "THE SAME LINE AGAIN\n"
    rows = [(1, text + line * 10), (2, f"<{text[1_000:]}>"), (3, f"({line * 150_000})")]
    deduplicated_df = remove_repeated_substrings(corpus(rows)).selectExpr(
        "doc_id", "string(kept)"
    )
    assert_rows_equal(deduplicated_df, [rows[0], (2, "<>"), (3, "()")])
