"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Each partition incrementally computes the spectrum of its rows, and the spectra are merged by tree aggregation.
A second pass over all rows refines the leading subspace with the Rayleigh-Ritz method, removing the rounding
error accumulated by the updates. Fitting shuffles no vectors and collects only one spectrum to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    expr,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from wardline.llm.spectrum import RELATIVE_TOLERANCE, Spectrum
from wardline.llm.tasks import ship_library
from wardline.sources.workspace import materialize

# Larger values are treated as infinite, because summing their squares could overflow.
MAX_ABS_VALUE = 1e100
BLOCK_ROWS = 10_000
SPECTRA_PER_MERGE = 16
# Extra components included in the refined subspace, in case eigenvalues are closely spaced.
OVERSAMPLING_COMPONENTS = 8


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted model: the `mean`, the principal `components` as unit columns, and their `variances`, descending.

    Each component's largest-magnitude entry is positive. Covariances are normalised by `n_vectors`.
    """

    n_vectors: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if the total variance is zero."""
        return self.variances / (self.total_variance or 1)

    @property
    def projection(self) -> np.ndarray:
        """The whitening matrix applied to centred vectors. Zero-variance components map to 0."""
        return self.components / np.sqrt(
            np.where(self.variances > 0, self.variances, np.inf)
        )


def _is_valid_vector(dimensions: int | None = None) -> Column:
    """Build a predicate that selects valid embeddings.

    It runs on every pass, so it avoids higher-order functions, which Spark interprets element by element.
    """
    size = F.size("embedding")
    elements = col("embedding").cast("array<double>")
    # `array_contains` returns null if there is no match and an element is null, so those rows are filtered out too.
    is_complete = ~array_contains(elements, math.nan)
    is_finite = (array_min(elements) > -MAX_ABS_VALUE) & (
        array_max(elements) < MAX_ABS_VALUE
    )
    return is_complete & is_finite & (size == dimensions if dimensions else size > 0)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


def deduplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """Materialize the distinct valid embeddings for a multi-pass fit in which duplicates add no weight."""
    return materialize(
        embeddings.select("embedding").filter(_is_valid_vector()).distinct()
    )


def _compute_spectrum(vectors: DataFrame, dimensions: int, block_rows: int) -> Spectrum:
    def compute_partition_spectrum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[0].slice(offset, block_rows)
            for batch in batches
            for offset in range(0, len(batch), block_rows)
        )
        spectrum = reduce(
            Spectrum.with_rows, map(_to_matrix, blocks), Spectrum.empty(dimensions)
        )
        if spectrum.n_rows:
            yield pa.record_batch({"spectrum": [spectrum.to_bytes()]})

    def merge_spectra(group: pa.Table) -> pa.Table:
        sorted_spectra = (
            Spectrum.from_bytes(packed.as_py(), dimensions)
            for packed in group.sort_by("part")["spectrum"]
        )
        return pa.table(
            {
                "spectrum": [reduce(Spectrum.merged, sorted_spectra).to_bytes()],
                "part": group["group"][:1],
            }
        )

    spectra = materialize(
        vectors.mapInArrow(compute_partition_spectrum, "spectrum binary").withColumn(
            "part", spark_partition_id()
        )
    )
    (max_part_id,) = spectra.select(F.max("part")).first()
    while max_part_id:
        groups = spectra.withColumn(
            "group", expr(f"part div {SPECTRA_PER_MERGE}")
        ).groupBy("group")
        spectra = groups.applyInArrow(merge_spectra, "spectrum binary, part long")
        max_part_id = max_part_id // SPECTRA_PER_MERGE
    return Spectrum.from_bytes(spectra.toArrow()["spectrum"][0].as_py(), dimensions)


def _projected_covariance(
    vectors: DataFrame, mean: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute the covariance of the vectors after centring them and projecting onto the columns of `basis`."""
    size = basis.shape[1] + 1

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size))
        for batch in batches:
            projected = np.column_stack(
                [np.ones(len(batch)), (_to_matrix(batch[0]) - mean) @ basis]
            )
            sums += projected.T @ projected
        yield pa.record_batch({"cell": np.arange(sums.size), "moment": sums.ravel()})

    cell_sums = (
        vectors.mapInArrow(compute_moments, "cell long, moment double")
        .groupBy("cell")
        .sum("moment")
    )
    sums = cell_sums.toArrow().sort_by("cell")[1].to_numpy().reshape(size, size)
    means = sums / max(sums[0, 0], 1)
    return means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])


def fit_whitening(
    embeddings: DataFrame, n_components: int = 16, block_rows: int = BLOCK_ROWS
) -> WhiteningModel:
    """Fit a whitening model with up to `n_components` on the numeric array column `embedding`.

    A vector is skipped if it is null or empty, contains a null or non-finite element, or does not have the most
    common length (ties go to the longer one). Duplicates count each time unless `deduplicate_vectors` is applied
    first. Components with equal variance form an arbitrary orthonormal basis. Other columns are ignored, and empty
    input produces a model with no components. See `Spectrum.with_rows` for how blocks are processed.
    """
    ship_library(embeddings.sparkSession)
    size_counts = (
        embeddings.filter(_is_valid_vector())
        .groupBy(F.size("embedding").alias("size"))
        .count()
    )
    if not (
        dimensions := size_counts.select(
            max_by("size", struct("count", "size"))
        ).first()[0]
    ):
        return WhiteningModel(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    vectors = embeddings.select("embedding").filter(_is_valid_vector(dimensions))
    spectrum = _compute_spectrum(vectors, dimensions, block_rows)

    basis, _ = np.linalg.qr(
        spectrum.vectors[:, ::-1][:, : n_components + OVERSAMPLING_COMPONENTS]
    )
    variances, rotation = np.linalg.eigh(
        _projected_covariance(vectors, spectrum.mean, basis)
    )
    variances = variances[::-1][:n_components]
    components = basis @ rotation[:, ::-1][:, :n_components]
    components *= np.sign(
        np.take_along_axis(components, np.abs(components).argmax(axis=0)[None], axis=0)
    )
    variances = np.where(
        variances > RELATIVE_TOLERANCE * dimensions * variances.max(initial=0),
        variances,
        0,
    )
    return WhiteningModel(
        spectrum.n_rows,
        spectrum.mean,
        components,
        variances,
        spectrum.values.sum() / spectrum.n_rows,
    )


def whiten(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Whiten each valid vector of the model's dimension, returning `vec_id`, `embedding` and the `whitened` array.

    There is no shuffle, so ids may be null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    ship_library(embeddings.sparkSession)
    mean, projection = model.mean, model.projection
    valid_rows = embeddings.select("vec_id", "embedding").filter(
        _is_valid_vector(len(mean)) & lit(model.n_vectors > 0)
    )

    def whiten_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whitened = (_to_matrix(batch["embedding"]) - mean) @ projection
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * whitened.shape[1]
            yield batch.append_column(
                "whitened", pa.ListArray.from_arrays(offsets, whitened.ravel())
            )

    return valid_rows.mapInArrow(
        whiten_partition, f"{valid_rows.schema.toDDL()}, whitened array<double>"
    )


def identity_error(embeddings: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix.

    Zero-variance components are excluded.
    """
    if not model.variances.any():
        return 0.0
    vectors = embeddings.select("embedding").filter(_is_valid_vector(len(model.mean)))
    covariance = _projected_covariance(vectors, model.mean, model.projection)
    return float(np.abs(covariance - np.diag(model.variances > 0)).max())
