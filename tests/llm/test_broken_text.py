"""Tests for invalid UTF-8, as found in web crawls or in text truncated in the middle of a character."""

import pytest

from tests.compare import assert_rows_equal
from wardline.llm import queries
from wardline.llm.packing import pack_documents
from wardline.llm.secret_scan import redact_secrets
from wardline.llm.token_counts import count_tokens
from wardline.llm.warc import read_archives, write_archives

# Intentionally malformed. The credential is fake.
INVALID_UTF8 = b"caf\xc3 token=k3Jx9QmZ72 \xff end \xe2\x82"
DECODED_TEXT = INVALID_UTF8.decode(errors="replace")


@pytest.fixture
def documents(frame):
    return frame([(1, INVALID_UTF8)], "doc_id long, text binary").selectExpr(
        "doc_id", "string(text) AS text"
    )


def test_tokenizers_receive_replacement_characters(documents, library_ids):
    tokenizer_name = queries.PACKING_TOKENIZER
    assert count_tokens(documents, tokenizer_name).first().n_tokens == len(
        library_ids(tokenizer_name, DECODED_TEXT)
    )
    assert (
        pack_documents(documents, tokenizer_name, 1).first().doc_tokens
        == len(library_ids(tokenizer_name, DECODED_TEXT)) + 1
    )


def test_redacts_secrets_in_invalid_utf8(documents):
    assert_rows_equal(
        redact_secrets(documents), [(1, DECODED_TEXT.replace("k3Jx9QmZ72", "[SECRET]"))]
    )


def test_warc_round_trip_preserves_payload_bytes(spark, documents, tmp_path):
    write_archives(
        documents.selectExpr("doc_id AS page_id", "text AS url", "text AS html"),
        str(tmp_path),
    )
    assert_rows_equal(
        read_archives(spark, str(tmp_path)).select("url", "payload"),
        [(DECODED_TEXT, INVALID_UTF8)],
    )
