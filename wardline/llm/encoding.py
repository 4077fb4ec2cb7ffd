"""Text encoding with a `tokenizers` file, cached so each distinct word is tokenized only once per worker."""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardline.llm.memo import BoundedCache
from wardline.llm.tasks import pack_binary_array, flatten_bytes, ship_library

# Together, these limits keep each worker's cache under about 100 MB.
CACHE_MAX_ENTRIES = 1_800_000
CACHE_MAX_KEY_BYTES = 48

# Tokenizer configurations for which `_find_piece_starts` splits only where the tokenizer itself does.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPACE_PRESERVING_PRETOKENIZERS = [_BYTE_LEVEL | {"use_regex": True}]
_SPACE_DROPPING_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]
# With those configurations, a piece matching this pattern is a single word and can be passed directly to the model.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level models map printable bytes to their Latin-1 characters and the rest to consecutive code points from U+0100.
_REMAPPED_BYTES = {
    byte: 256 + rank
    for rank, byte in enumerate(
        sorted({*range(256)} - {*map(ord, ByteLevel.alphabet())})
    )
}
_BYTE_CHARACTERS = "".join(chr(_REMAPPED_BYTES.get(byte, byte)) for byte in range(256))
# Punctuation that never shares a token with the preceding letter.
_TRAILING_PUNCTUATION = '.,;:!?")#$%&*'


def _build_byte_mask(pattern: bytes) -> np.ndarray:
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


def _build_split_table() -> np.ndarray:
    """Build a byte-pair lookup table: bit 0 is set if a piece starts at the first byte, bit 1 if at the second.

    UTF-8 characters with a lead byte from C3 to DF are never whitespace.
    """
    is_punctuation = _build_byte_mask(f"[{_TRAILING_PUNCTUATION}]".encode())
    is_visible = _build_byte_mask(rb"[A-Za-z0-9(|>\xC3-\xDF]") | is_punctuation
    split_at_first = np.outer(_build_byte_mask(rb"[ \n]"), is_visible)
    split_at_second = np.outer(_build_byte_mask(rb"\n"), is_visible) | np.outer(
        _build_byte_mask(rb"[A-Za-z]"), is_punctuation
    )
    return (split_at_first + 2 * split_at_second).astype(np.uint8).ravel()


_SPLIT_TABLE = _build_split_table()


def _find_piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split the texts into pieces.

    Splits fall at text boundaries, before a space or newline that precedes a word, after such a newline,
    and before a word's trailing punctuation.
    """
    split_flags = _SPLIT_TABLE.take(data[:-1].astype(np.uint16) << 8 | data[1:])
    split_flags[offsets[(0 < offsets) & (offsets < len(data))] - 1] = 0
    start_mask = np.zeros(len(data) + 1, np.uint8)
    start_mask[: len(split_flags)] = split_flags & 1
    start_mask[1 : len(split_flags) + 1] |= split_flags >> 1
    start_mask[offsets] = 1
    return np.flatnonzero(start_mask.view(bool))


def _get_pipeline_steps(config: dict | None, key: str) -> list[dict]:
    return [] if config is None else config.get(key, [config])


def _splits_at_words(config: dict) -> bool:
    def is_split_safe(token: dict) -> bool:
        options = (
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            token["normalized"],
        )
        return (
            not any(options)
            and re.fullmatch(rf"<[^\s{_TRAILING_PUNCTUATION}]*>", token["content"])
            is not None
        )

    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in _get_pipeline_steps(config["normalizer"], "normalizers")
        )
        and _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
        in (_SPACE_PRESERVING_PRETOKENIZERS, _SPACE_DROPPING_PRETOKENIZERS)
        and all(map(is_split_safe, config["added_tokens"]))
    )


class Encoder:
    """Caching encoder equivalent to `Tokenizer.encode` without added special tokens, truncation or padding.

    `splits_at_words` is true if the tokenizer is known to encode words independently, using a pattern with no
    lookbehind. Only then are texts split into pieces; otherwise each text is encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Disable the post-processor: it could only trim offsets, which must stay contiguous.
        self.tokenizer.post_processor = None
        config = json.loads(definition)
        self.splits_at_words = _splits_at_words(config)
        self.longest_special = max(
            (len(token["content"]) for token in config["added_tokens"]), default=0
        )
        self._keeps_spaces = [
            config["pre_tokenizer"]
        ] == _SPACE_PRESERVING_PRETOKENIZERS
        self._normalize = (
            self.tokenizer.normalizer.normalize_str if config["normalizer"] else str
        )
        self._model = self.tokenizer.model
        self._memo = BoundedCache(
            self._packed_ids, CACHE_MAX_ENTRIES, CACHE_MAX_KEY_BYTES
        )

    def _word_ids(self, pieces: Iterable[str]) -> Iterator[list[int]]:
        """Tokenize plain words, joining them with periods to map them to the byte-level alphabet in one call."""
        words = map(
            self._normalize, pieces if self._keeps_spaces else map(str.lstrip, pieces)
        )
        byte_level_text, _ = codecs.charmap_decode(
            ".".join(words).encode(), "strict", _BYTE_CHARACTERS
        )
        return (
            [token.id for token in tokens]
            for tokens in map(self._model.tokenize, byte_level_text.split("."))
        )

    def _piece_ids(self, pieces: list[str]) -> Iterator[list[int]]:
        word_mask = [
            self.splits_at_words and _PLAIN_WORD.fullmatch(piece) is not None
            for piece in pieces
        ]
        word_ids = self._word_ids(compress(pieces, word_mask))
        for piece, is_word in zip(pieces, word_mask):
            yield (
                next(word_ids)
                if is_word
                else self.tokenizer.encode(piece, add_special_tokens=False).ids
            )

    def _packed_ids(self, pieces: pa.Array) -> pa.Array:
        encoded = self._piece_ids(pieces.cast(pa.string()).to_numpy(False).tolist())
        return pa.array(
            [array("I", ids).tobytes() for ids in encoded], pa.large_binary()
        )

    def encode_in_pieces(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode the texts delimited by `offsets`. Return token IDs and each independent piece's byte and token offsets."""
        starts = (
            _find_piece_starts(data, offsets)
            if self.splits_at_words
            else np.unique(offsets)
        )
        pieces = pack_binary_array(data, starts).dictionary_encode()
        packed_ids, packed_offsets = flatten_bytes(
            self._memo.look_up(pieces.dictionary).take(pieces.indices)
        )
        return packed_ids.view(np.uint32), starts, packed_offsets // 4

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the `len(texts) + 1` offsets that delimit them."""
        data, offsets = flatten_bytes(texts)
        ids, byte_offsets, token_offsets = self.encode_in_pieces(data, offsets)
        return ids, token_offsets[np.searchsorted(byte_offsets, offsets)]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker's encoder, reusing it so its cache persists across tasks."""
    return Encoder(definition)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file, whose size does not grow with the data. Relative paths resolve against `TOKENIZER_DIR`."""
    ship_library(spark)
    return spark.sparkContext.broadcast(
        Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")
    )
