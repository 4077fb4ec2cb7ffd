"""Language identification with a byte-level bidirectional GRU.

Each byte gets language probabilities from its full left and right context, and these are mean-pooled per document.
Texts are concatenated and split into chunks that run in parallel, with hidden states propagated in both directions.
Throughput and memory use are therefore independent of text length, and results do not depend on chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    get,
    greatest,
    length,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from wardline.llm import gru
from wardline.llm.corpus import text_or_empty
from wardline.llm.tasks import flatten_bytes, ship_library, split_batches

UNDETERMINED = "und"
# A segment never spans texts. It is the unit of pooling and the truncation length for backpropagation.
SEGMENT_BYTES = 64
SEGMENTS_PER_TRAINING_STEP = 96
SEGMENTS_PER_PIECE = 32
PIECES_PER_PASS = 1_024
# Half the capacity of a pass, so only a single long text can require multiple passes.
BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and model hyperparameters.

    The sample has at most `max_documents`, split evenly across at most `max_languages`. Each document contributes
    an excerpt of up to `excerpt_bytes` from any offset in its text, so the defaults collect at most 16 MB.
    """

    max_documents: int = 8_192
    excerpt_bytes: int = 2_048
    max_languages: int = 512
    units: int = 8
    steps: int = 200
    seed: int = 0


def _build_segments(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Build a (position, segment) token array with one segment per start offset, padded past the end of its text."""
    indices = starts + np.arange(SEGMENT_BYTES)[:, None]
    return np.where(indices < ends, data.take(indices, mode="clip"), np.int16(gru.PAD))


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier, consisting of sorted language labels and GRU weights."""

    languages: tuple[str, ...]
    weights: gru.Weights

    def probabilities(
        self,
        texts: pa.Array,
        segments_per_chunk: int = SEGMENTS_PER_PIECE,
        chunks_per_pass: int = PIECES_PER_PASS,
    ) -> np.ndarray:
        """Return mean-pooled byte probabilities of shape (text, language). Empty texts get zeros."""
        (data, offsets), totals = flatten_bytes(texts), np.zeros(
            (len(texts), len(self.languages))
        )
        if not len(data) or not self.languages:
            return totals
        # Every text ends in padding, and the last text is padded to a chunk boundary.
        counts = np.diff(offsets) // SEGMENT_BYTES + 1
        counts[-1] += -counts.sum() % segments_per_chunk
        text_ids = np.repeat(np.arange(len(texts)), counts)
        starts = offsets[text_ids] + SEGMENT_BYTES * (
            np.arange(len(text_ids)) - (np.cumsum(counts) - counts)[text_ids]
        )
        segments_per_pass = segments_per_chunk * chunks_per_pass
        passes = [
            slice(start, start + segments_per_pass)
            for start in range(0, len(text_ids), segments_per_pass)
        ]

        def build_chunks(span: slice) -> np.ndarray:
            segments = _build_segments(data, starts[span], offsets[text_ids[span] + 1])
            return np.ascontiguousarray(
                segments.T.reshape(-1, segments_per_chunk * SEGMENT_BYTES).T
            )

        # Each pass's backward state depends on all later passes, so compute those states first.
        forward = gru.initial_state(self.weights, 1)[0, :, 0]
        backward = [forward]
        for span in passes[:0:-1]:
            backward.append(
                gru.chained_states(
                    self.weights, build_chunks(span), forward, backward[-1]
                )[-1, 1, :, 0].copy()
            )
        for span in passes:
            sums, forward = self._segment_sums(
                build_chunks(span), forward, backward.pop()
            )
            np.add.at(totals, text_ids[span], sums)
        return np.minimum(totals / np.maximum(np.diff(offsets), 1)[:, None], 1)

    def _segment_sums(
        self, chunks: np.ndarray, forward: np.ndarray, backward: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run one pass and return probability sums of shape (segment, language) and the final forward state."""
        states = gru.chained_states(self.weights, chunks, forward, backward)
        by_segment = (
            np.split(rows, len(chunks) // SEGMENT_BYTES)
            for rows in (states[:, 0], states[::-1, 1], chunks)
        )
        sums = np.stack(
            [
                gru.predict_from_states(self.weights, *segments).sum(axis=0).T
                for segments in zip(*by_segment)
            ],
            1,
        )
        return sums.reshape(-1, len(self.languages)), states[-1, 0, :, -1].copy()


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _sample_training_data(documents: DataFrame, config: TrainingConfig) -> pa.Table:
    """Collect a sample stratified by language. Sampling is hash-based, so it does not depend on partitioning."""
    labelled = documents.filter(col("lang").isNotNull() & _has_letter()).select(
        col("lang").cast("string").alias("lang"),
        xxhash64("doc_id", "text", lit(config.seed)).alias("draw"),
        text_or_empty().cast("binary").alias("bytes"),
    )
    counts = dict(labelled.groupBy("lang").count().take(config.max_languages + 1))
    if len(counts) > min(config.max_languages, config.max_documents):
        raise ValueError(
            "the labels name more languages than the training bounds allow"
        )
    quota = config.max_documents // max(len(counts), 1)
    languages = lit(list(counts)).cast("array<string>")
    count_by_lang = map_from_arrays(
        languages, lit(list(counts.values())).cast("array<long>")
    )
    # Downsample to a few times the quota first to keep each language's window partition small.
    downsampled = labelled.filter(
        (col("draw") / 2.0**64 + 0.5) * count_by_lang[col("lang")] <= 2 * quota + 32
    )
    start = (
        pmod("draw", greatest(length("bytes") - config.excerpt_bytes + 1, lit(1))) + 1
    )
    excerpts = downsampled.select(
        "lang",
        "draw",
        substring("bytes", start, lit(config.excerpt_bytes)).alias("bytes"),
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample = excerpts.distinct().withColumn("rank", rank).filter(col("rank") <= quota)
    return sample.toArrow().sort_by([("lang", "ascending"), ("rank", "ascending")])


def fit_language_model(
    documents: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on a bounded sample of rows with a non-null `lang` and at least one letter in `text`.

    Each step samples languages uniformly. If no rows qualify, the model has no languages.
    Duplicate rows count once, ids may be null, and other columns are ignored.
    """
    sample = _sample_training_data(documents, config)
    rng = np.random.default_rng(config.seed)
    languages, first_rows, counts = np.unique(
        sample["lang"].to_numpy(), return_index=True, return_counts=True
    )
    data, offsets = flatten_bytes(sample["bytes"])

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while len(languages) > 1:
            labels = rng.integers(len(languages), size=SEGMENTS_PER_TRAINING_STEP)
            rows = first_rows[labels] + rng.integers(counts[labels])
            starts = rng.integers(offsets[rows], offsets[rows + 1])
            # Truncate a quarter of the segments to mimic those at the end of a text.
            ends = np.minimum(
                offsets[rows + 1],
                starts + rng.integers(1, 4 * SEGMENT_BYTES, len(rows)),
            )
            yield _build_segments(data, starts, ends), labels

    weights = gru.train(
        gru.initial_weights(config.units, len(languages), rng),
        generate_batches(),
        config.steps,
    )
    return LanguageModel(tuple(languages), weights)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score` and a `probabilities` map for each input row, without a shuffle.

    Predictions use only the text, so ids may be null or duplicated. If the text is null or has no letters, or the
    model has no languages, the prediction is `und` with score 0. Ties go to the language that sorts first.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    ship_library(documents.sparkSession)
    texts = documents.select(
        "doc_id", when(_has_letter(), text_or_empty()).otherwise("").alias("text")
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", BATCH_BYTES):
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(model.languages)
            pooled = pa.ListArray.from_arrays(
                offsets, model.probabilities(batch["text"]).ravel()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "pooled": pooled})

    languages = lit(list(model.languages)).cast("array<string>")
    score = coalesce(array_max("pooled"), lit(0.0))
    top_language = get(languages, (array_position("pooled", score) - 1).cast("int"))
    return texts.mapInArrow(
        predict,
        StructType([texts.schema["doc_id"]]).add("pooled", ArrayType(DoubleType())),
    ).select(
        "doc_id",
        when(score > 0, top_language).otherwise(UNDETERMINED).alias("lang_pred"),
        score.alias("score"),
        map_from_arrays(languages, "pooled").alias("probabilities"),
    )
