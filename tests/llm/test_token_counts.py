import json
import os
from itertools import islice, product
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.samples import edge_case_rows, generate_text, read_table_rows
from wardline.llm import queries
from wardline.llm.encoding import Encoder
from wardline.llm.token_counts import count_tokens_in_chunks, count_tokens

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

FRAGMENTS = [
    *"aZ09.,'!<|>-é×İΣ漢🙂",
    *" \n\t\r\u00a0\u0085\u2003\u3000\u0301\u0323\u1100\u1161\x00\x1c",
    *[
        "the",
        " of",
        "'s",
        "'ll",
        "\n\n",
        "   ",
        "...",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endof",
        "x" * 40,
    ],
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=120).map("".join)


def read_tokenizer_json(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(
    scope="module", params=[queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def named_encoder(request):
    return request.param, Encoder(read_tokenizer_json(request.param))


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(
    named_encoder, library_ids, texts
):
    name, encoder = named_encoder
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert encoder.splits_at_words
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == [library_ids(name, text) for text in texts]


@settings(max_examples=300, deadline=None, database=None)
@given(
    text=TEXTS,
    copies=st.integers(1, 6),
    chunk=st.integers(1, 40),
    overlap=st.integers(1, 30),
)
def test_chunked_token_count_matches_full_text_count(
    named_encoder, library_ids, text, copies, chunk, overlap
):
    name, encoder = named_encoder
    result = count_tokens_in_chunks(encoder, text * copies, chunk + overlap, overlap)
    assert result.n_tokens == len(library_ids(name, text * copies))


def test_overlap_within_single_word_is_widened(named_encoder, library_ids):
    name, encoder = named_encoder
    text = f"{generate_text(100, 1)} {'ab' * 3_000} {generate_text(500, 2)}"
    result = count_tokens_in_chunks(encoder, text, 500, 50)
    assert result.n_tokens == len(library_ids(name, text))
    assert result.n_widenings > 0 and result.n_chunks > 3


def test_word_is_not_reencoded_for_different_trailing_punctuation(
    named_encoder, library_ids, monkeypatch
):
    name, encoder = named_encoder
    punctuation = ["!", "?", ";", ":", '")', "***", " |"]
    text = " ".join(
        word + suffix
        for word in generate_text(200, "marked").split()
        if word.isascii()
        for suffix in punctuation
    )
    monkeypatch.setattr(encoder, "tokenizer", Mock(wraps=encoder.tokenizer))
    assert encoder.encode(pa.array([text]))[0].tolist() == library_ids(name, text)
    assert encoder.tokenizer.encode.call_count <= len(punctuation)


@settings(max_examples=300, deadline=None, database=None)
@given(
    text=st.lists(
        st.sampled_from([*FRAGMENTS, *';:?"()#$%&* \n', "\u0338"]), max_size=120
    ).map("".join)
)
def test_splitting_at_punctuation_preserves_token_ids(named_encoder, library_ids, text):
    name, encoder = named_encoder
    assert encoder.encode(pa.array([text]))[0].tolist() == library_ids(name, text)


def test_large_vocabulary_stays_cached_across_batches():
    encoder = Encoder(read_tokenizer_json(queries.PACKING_TOKENIZER))
    words = map("".join, product("etaoinshrdlucmf", repeat=5))
    batches = [pa.array([" ".join(islice(words, 25_000))]) for _ in range(25)]
    first_pass = [encoder.encode(batch)[0].tobytes() for batch in batches]
    model, cache_misses = encoder._model, []
    encoder._model = Mock(
        tokenize=lambda word: cache_misses.append(word) or model.tokenize(word)
    )
    assert [encoder.encode(batch)[0].tobytes() for batch in batches] == first_pass
    assert len(cache_misses) < 625_000 / 100


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(read_tokenizer_json(queries.PACKING_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(config))
    text = "One line.\nAnother, longer."
    assert not encoder.splits_at_words
    assert (
        encoder.encode(pa.array([text, ""]))[0].tolist()
        == encoder.tokenizer.encode(text).ids
    )


def test_handles_edge_case_rows_and_empty_input(corpus, library_ids):
    name = queries.COUNTING_TOKENIZER
    counts_df = count_tokens(corpus(edge_case_rows()), name).select(
        "doc_id", "n_bytes", "n_tokens"
    )
    assert_rows_equal(
        counts_df,
        [
            (i, len((text or "").encode()), len(library_ids(name, text)))
            for i, text in edge_case_rows()
        ],
    )
    assert count_tokens(corpus([]), name).count() == 0


def test_job_counts_match_tokenizer_library(spark, small_dir, library_ids):
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    counts = {
        doc_id: len(library_ids(queries.COUNTING_TOKENIZER, text))
        for doc_id, text in rows
    }
    expected = [
        (doc_id, len(text.encode()), counts[doc_id], counts[doc_id] > 2048)
        for doc_id, text in rows
    ]
    assert_rows_equal(
        queries.token_counts(spark, small_dir).drop("n_chunks", "n_widenings"), expected
    )
