"""Pack documents into training sequences along a space-filling curve.

Each document's token counts are feature-hashed into a vector, which a fixed random projection reduces to a few
dimensions. A Hilbert curve through that space puts similar documents near each other. Documents are range-sorted
by Hilbert key, concatenated, and split into fixed-length sequences. Only the last sequence of the corpus can need
padding, and the layout does not depend on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from wardline.llm.corpus import bind_once, decodable_text, row_key
from wardline.llm.encoding import encoder_for, broadcast_tokenizer
from wardline.llm.hilbert import hilbert_keys
from wardline.llm.shuffles import store
from wardline.llm.tasks import pack_binary_array, flatten_bytes, split_batches
from wardline.operators.ordering import with_running_total

BATCH_BYTES = 2 << 20
BATCH_ROWS = 2_000
ID_BYTES = 4
FEATURE_BITS = 10
DIMENSIONS = 6
CELL_BITS = 10

# Fibonacci hashing: an odd multiplier, 2^32 divided by the golden ratio, spreads consecutive ids over the top bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PROJECTION = np.random.RandomState(0).standard_normal((1 << FEATURE_BITS, DIMENSIONS))
# Center the projection so it ignores the uniform component that all long documents share.
_PROJECTION -= _PROJECTION.mean(axis=0)


def document_hilbert_keys(ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each document's Hilbert key from its token ids, which are delimited by consecutive `offsets`."""
    lengths = np.diff(offsets)
    bins = np.repeat(np.arange(len(lengths)) << FEATURE_BITS, lengths) + (
        ids * _HASH_MULTIPLIER >> 32 - FEATURE_BITS
    )
    counts = np.bincount(bins, minlength=len(lengths) << FEATURE_BITS).reshape(
        len(lengths), -1
    )
    # Square roots of relative frequencies form unit vectors, so coordinates are roughly standard normal for any corpus.
    points = np.sqrt(counts / np.maximum(lengths, 1)[:, None]) @ _PROJECTION
    cells = ((np.tanh(points) + 1) * (1 << CELL_BITS - 1)).astype(np.int64)
    return hilbert_keys(np.minimum(cells, (1 << CELL_BITS) - 1), CELL_BITS)


def _smallest_id_dtype(tokenizer_bc: Broadcast, end_id: int) -> np.dtype:
    """Return the smallest dtype that fits the vocabulary and `end_id`, to minimize storage and shuffle size."""
    return np.min_scalar_type(
        max(end_id, *encoder_for(tokenizer_bc.value).tokenizer.get_vocab().values())
    )


def _upcast_ids(ids: Column, id_dtype: np.dtype) -> Column:
    def upcast(pieces: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(pieces)
        return pack_binary_array(
            data.view(id_dtype).astype("<u4"), offsets // id_dtype.itemsize
        )

    return arrow_udf(upcast, "binary")(ids)


def _tokenize_documents(
    documents: DataFrame, tokenizer_bc: Broadcast, end_id: int, id_dtype: np.dtype
) -> DataFrame:
    texts = documents.select(row_key().alias("row_key"), decodable_text().alias("text"))
    schema = StructType(
        [
            texts.schema["row_key"],
            *StructType.fromDDL("curve_key long, doc_tokens long, ids binary"),
        ]
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BATCH_BYTES, BATCH_ROWS):
            ids, offsets = encoder_for(tokenizer_bc.value).encode(batch["text"])
            bounds = offsets + np.arange(len(offsets))
            packed = pack_binary_array(
                np.insert(ids.astype(id_dtype), offsets[1:], end_id), bounds
            )
            yield pa.record_batch(
                [
                    batch["row_key"],
                    document_hilbert_keys(ids, offsets),
                    np.diff(bounds),
                    packed,
                ],
                schema.names,
            )

    return texts.mapInArrow(tokenize, schema)


def _split_at_sequence_boundaries(
    ids: Column, id_bytes: int, sequence_tokens: int
) -> Column:
    """Split the tokens between corpus offsets `begin` and `end` into one piece per sequence.

    Split before exploding into rows; otherwise every row would carry a copy of the whole document.
    """

    def build_piece(sequence_id: Column) -> Column:
        sequence_start = sequence_id * sequence_tokens
        piece_start = greatest("begin", sequence_start)
        start = piece_start - col("begin")
        length = least("end", sequence_start + sequence_tokens) - piece_start
        return struct(
            start.alias("start"),
            length.alias("length"),
            sequence_id.alias("sequence_id"),
            (piece_start - sequence_start).alias("offset"),
            substring(ids, start * id_bytes + 1, length * id_bytes).alias("ids"),
        )

    return transform(
        expr(f"sequence(begin div {sequence_tokens}, (end - 1) div {sequence_tokens})"),
        build_piece,
    )


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int, sequence_tokens: int = 2048
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. Every token is in exactly one piece.

    Each document is encoded with the `tokenizers` file `tokenizer` and terminated with `end_id`. The columns are
    `doc_id`, `start` and `length` within the document, `doc_tokens`, `sequence_id` and `offset` within the sequence,
    `curve_key`, and `ids` as little-endian 32-bit integers. The ids are persisted to a table in the shared directory.

    A null or empty text encodes to just `end_id`. Hilbert key ties are broken by id (nulls first), then by text.
    Rows are not deduplicated, so a duplicate is packed once per occurrence.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if sequence_tokens < 1:
        raise ValueError("a sequence needs room for one token at least")
    tokenizer_bc = broadcast_tokenizer(documents.sparkSession, tokenizer)
    id_dtype = _smallest_id_dtype(tokenizer_bc, end_id)
    tokens = _tokenize_documents(documents, tokenizer_bc, end_id, id_dtype)
    tokens = store(tokens.withColumn("row_no", monotonically_increasing_id()))
    sort_keys = ["curve_key", "row_key", "row_no"]
    end_offsets = with_running_total(
        tokens.drop("ids"), sort_keys, "end", col("doc_tokens")
    ).select("row_no", "end")

    with_offsets = tokens.join(end_offsets, "row_no").withColumn(
        "begin", col("end") - col("doc_tokens")
    )
    piece_columns = inline(
        bind_once(
            col("ids"),
            lambda ids: _split_at_sequence_boundaries(
                ids, id_dtype.itemsize, sequence_tokens
            ),
        )
    )
    pieces = with_offsets.select(
        "row_key.doc_id", "doc_tokens", "curve_key", piece_columns
    )
    ids = _upcast_ids(col("ids"), id_dtype).alias("ids")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        ids,
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = 2048
) -> DataFrame:
    """Concatenate the pieces into one row per sequence, with `sequence_id`, `n_tokens`, `doc_ids` and `ids`.

    `ids` is padded to `sequence_tokens`, unless `n_tokens` is a power of two. The pieces come from
    `pack_documents`, so sequence size is bounded regardless of document length. Null and duplicate document ids are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(
        ids, sequence_tokens * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
    )
