import random
import re
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from tests.compare import assert_rows_equal
from tests.llm.samples import edge_case_rows, generate_text, read_table_rows
from wardline.llm import queries
from wardline.llm.hilbert import hilbert_keys
from wardline.llm.packing import assemble_sequences, pack_documents

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

TOKENIZER = queries.PACKING_TOKENIZER


def unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


def sort_and_validate_pieces(pieces_df):
    """Return the pieces sorted by sequence and offset, asserting that they are contiguous and overflow no sequence."""
    rows = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    total_tokens = 0
    for piece in rows:
        assert (piece.sequence_id, piece.offset) == divmod(
            total_tokens, 2048
        ) and 0 < piece.length <= 2048 - piece.offset
        total_tokens += piece.length
    return rows


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_edge_case_rows_round_trip_through_packing(corpus, library_ids):
    pieces_df = pack_documents(corpus(edge_case_rows()), TOKENIZER, 1)
    unpacked = []
    for piece in (rows := sort_and_validate_pieces(pieces_df)):
        if not piece.start:
            unpacked.append((piece.doc_id, []))
        unpacked[-1][1].extend(unpack_token_ids(piece.ids))
    assert_rows_equal(
        unpacked,
        [
            (doc_id, [*library_ids(TOKENIZER, text), 1])
            for doc_id, text in edge_case_rows()
        ],
    )

    token_stream = unpack_token_ids(b"".join(piece.ids for piece in rows))
    sequences = assemble_sequences(pieces_df, pad_id=7).orderBy("sequence_id").collect()
    assert unpack_token_ids(
        b"".join(sequence.ids for sequence in sequences)
    ) == token_stream + [7] * (-len(token_stream) % 2048)


def test_power_of_two_length_is_not_padded_and_empty_input_has_no_pieces(corpus):
    (sequence,) = assemble_sequences(
        pack_documents(corpus([(2, None), (1, "")] * 2), TOKENIZER, 1), 0
    ).collect()
    assert (sequence.doc_ids, unpack_token_ids(sequence.ids)) == ([1, 1, 2, 2], [1] * 4)
    empty_pieces_df = pack_documents(corpus([]), TOKENIZER, 1)
    assert (
        empty_pieces_df.count() == assemble_sequences(empty_pieces_df, 0).count() == 0
    )


def test_explode_does_not_copy_full_document_to_each_piece(corpus, library_ids):
    text = generate_text(20_000, "book")
    pieces_df = pack_documents(corpus([(1, text)]), TOKENIZER, 1, sequence_tokens=4)
    (passthrough_columns,) = re.findall(
        r"Generate .*, \[(.*)\], false",
        pieces_df._jdf.queryExecution().sparkPlan().toString(),
    )
    assert "ids#" not in passthrough_columns
    ids = pieces_df.orderBy("sequence_id").toArrow()["ids"].to_pylist()
    assert unpack_token_ids(b"".join(ids)) == [*library_ids(TOKENIZER, text), 1]


def test_clusters_documents_by_topic_regardless_of_partitioning(corpus):
    topics = [generate_text(30, topic).split() for topic in range(8)]
    rows = [
        (i, " ".join(random.Random(i).choices(topics[i % 8], k=400)))
        for i in range(160)
    ]
    pieces = sort_and_validate_pieces(pack_documents(corpus(rows), TOKENIZER, 1))
    topic_order = [piece.doc_id % 8 for piece in pieces if not piece.start]
    assert np.mean(np.diff(topic_order) == 0) > 0.7
    assert (
        sort_and_validate_pieces(
            pack_documents(corpus(rows[::-1], partitions=1), TOKENIZER, 1)
        )
        == pieces
    )


def test_job_packs_every_token_exactly_once(spark, small_dir, library_ids):
    expected_ids = {
        i: [*library_ids(TOKENIZER, text), 1]
        for i, text in read_table_rows(small_dir, "documents", "doc_id", "text")
    }
    token_counts = defaultdict(int)
    for piece in sort_and_validate_pieces(queries.packed_pieces(spark, small_dir)):
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(expected_ids[piece.doc_id]),
        )
        token_counts[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                expected_ids[piece.doc_id][piece.start : token_counts[piece.doc_id]],
                "<u4",
            )
        )
    assert token_counts == {
        doc_id: len(tokens) for doc_id, tokens in expected_ids.items()
    }
