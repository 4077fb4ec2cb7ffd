"""Shared corpus and tokenizer fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a DataFrame factory for `(doc_id, text)` rows, adding columns that collide with the operators' own."""
    colliding_columns = (
        "key",
        "row_key",
        "document",
        "words",
        "salt",
        "block",
        "fingerprint",
        "ids",
        "count",
        "kept",
    )

    def make_corpus(rows, partitions=3):
        documents_df = frame(rows, "doc_id long, text string").repartition(partitions)
        return documents_df.selectExpr(
            "*", *(f"'extra' AS {name}" for name in colliding_columns)
        )

    return make_corpus


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def library_ids(tokenizer_dir):
    """Return a function that encodes a full text with the `tokenizers` library to get reference token ids."""
    tokenizer_cache = {}

    def encode(name, text):
        if name not in tokenizer_cache:
            tokenizer_cache[name] = Tokenizer.from_file(str(tokenizer_dir / name))
        return tokenizer_cache[name].encode(text or "", add_special_tokens=False).ids

    return encode
