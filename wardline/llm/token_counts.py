"""Exact token counts for documents of any length, using overlap resynchronisation.

Tokenizing takes over 100 times a text's size in memory, so each document is encoded in overlapping chunks.
A chunk's tokens may be wrong near its edges but are correct in between. Adjacent chunks are therefore spliced
at a boundary in their overlap that is guaranteed to be a boundary in the full text too:

- The left chunk is correct from its own splice point onward, except in a trailing margin where a word or special
  token may be truncated. A word that starts before that margin also starts there in the full text.
- The tokenizer never looks back past the start of a word. If the right chunk starts a word at the same offset,
  its tokens from that point match those of the full text.

If the overlap has no such boundary, for example inside a very long word, it is doubled until one is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardline.llm.corpus import decodable_text
from wardline.llm.encoding import Encoder, encoder_for, broadcast_tokenizer
from wardline.llm.tasks import split_batches

BATCH_BYTES = 2 << 20


class TokenCount(NamedTuple):
    """The number of tokens, spliced chunks and overlap widenings for one text."""

    n_tokens: int
    n_chunks: int
    n_widenings: int


class _Chunk:
    """The tokens of `text[start:end]`. Piece offsets are stored; token offsets are computed on demand."""

    def __init__(self, encoder: Encoder, text: str, start: int, end: int):
        self._tokenizer = encoder.tokenizer
        self._text = text
        self.start = start
        self.end = min(end, len(text))
        data = np.frombuffer(text[start:end].encode(), np.uint8)
        self.ids, byte_bounds, self._id_bounds = encoder.encode_in_pieces(
            data, np.array([0, len(data)])
        )
        continuation_bytes = np.flatnonzero(data >> 6 == 2)
        self._char_bounds = (
            start + byte_bounds - np.searchsorted(continuation_bytes, byte_bounds)
        )

    def boundaries(self, low: int, high: int) -> dict[int, int]:
        """Map word start offsets to their first token index, for the pieces covering `text[low:high]`."""
        start_piece, end_piece = np.searchsorted(self._char_bounds, [low + 1, high]) - [
            1,
            0,
        ]
        char_offset = int(self._char_bounds[start_piece])
        token_offset = int(self._id_bounds[start_piece])
        encoding = self._tokenizer.encode(
            self._text[char_offset : self._char_bounds[end_piece]],
            add_special_tokens=False,
        )
        offsets = encoding.offsets
        word_ids = encoding.word_ids
        return {
            char_offset + offsets[i][0]: token_offset + i
            for i in range(1, len(word_ids))
            if word_ids[i] != word_ids[i - 1] and offsets[i - 1][1] <= offsets[i][0]
        }


def _find_splice_point(
    left: _Chunk, right: _Chunk, margin: int
) -> tuple[int, int] | None:
    """Return the token index of a stable boundary in each chunk, or None if there is no such boundary.

    A boundary is stable if both chunks share it and the next one, with identical token ids in between.
    """
    left_bounds, right_bounds = (
        chunk.boundaries(right.start, left.end) for chunk in (left, right)
    )
    common_offsets = sorted(
        offset
        for offset in left_bounds.keys() & right_bounds.keys()
        if offset < left.end - margin
    )
    for start, end in zip(common_offsets, common_offsets[1:]):
        if np.array_equal(
            left.ids[left_bounds[start] : left_bounds[end]],
            right.ids[right_bounds[start] : right_bounds[end]],
        ):
            return left_bounds[start], right_bounds[start]
    return None


def count_tokens_in_chunks(
    encoder: Encoder, text: str, chunk_chars: int, overlap_chars: int
) -> TokenCount:
    """Count the tokens in one text, keeping only two chunks in memory at a time."""
    left = _Chunk(encoder, text, 0, chunk_chars + overlap_chars)
    first_token = 0
    n_tokens = 0
    n_chunks = 1
    n_widenings = 0
    overlap = overlap_chars
    while left.end < len(text):
        right = _Chunk(encoder, text, left.end - overlap, left.end + chunk_chars)
        if splice := _find_splice_point(left, right, encoder.longest_special):
            n_tokens += splice[0] - first_token
            left = right
            first_token = splice[1]
            n_chunks = n_chunks + 1
            overlap = overlap_chars
        else:
            left = _Chunk(encoder, text, left.start, left.end + overlap)
            n_widenings = n_widenings + 1
            overlap = 2 * overlap
    return TokenCount(n_tokens + len(left.ids) - first_token, n_chunks, n_widenings)


def _count_batch(
    encoder: Encoder, texts: pa.Array, chunk_chars: int, overlap_chars: int
) -> np.ndarray:
    """Count tokens per text. Single-chunk texts need no splicing or offsets, so they are encoded together."""
    is_multi_chunk = (
        pc.utf8_length(texts).to_numpy() > chunk_chars + overlap_chars
    ) & encoder.splits_at_words
    counts = np.tile(TokenCount(0, 1, 0), (len(texts), 1))
    counts[~is_multi_chunk, 0] = np.diff(
        encoder.encode(texts.filter(~is_multi_chunk))[1]
    )
    for row in np.flatnonzero(is_multi_chunk):
        counts[row] = count_tokens_in_chunks(
            encoder, texts[row].as_py(), chunk_chars, overlap_chars
        )
    return counts


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 16_384,
    overlap_chars: int = 128,
) -> DataFrame:
    """Count the tokens in each document without a shuffle.

    Returns one row per input row: `doc_id`, `n_bytes`, `n_tokens`, `n_chunks` and `n_widenings`.

    `tokenizer_path` points to a `tokenizers` file. Counts match that library's result for the full text regardless
    of chunk and overlap size. Special tokens in the text are recognised, but none are added. Null text is treated
    as empty. Ids are passed through, so they may be null or duplicated.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    tokenizer_bc = broadcast_tokenizer(documents.sparkSession, tokenizer_path)
    schema = StructType([documents.select("doc_id").schema[0]])
    for name in ("n_bytes", *TokenCount._fields):
        schema.add(name, "long")

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BATCH_BYTES):
            counts = _count_batch(
                encoder_for(tokenizer_bc.value),
                batch["text"],
                chunk_chars,
                overlap_chars,
            )
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            yield pa.record_batch([batch["doc_id"], n_bytes, *counts.T], schema.names)

    return documents.select("doc_id", decodable_text().alias("text")).mapInArrow(
        count_partition_tokens, schema
    )
