from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.samples import read_table_rows
from wardline.llm import queries, whitening
from wardline.llm.spectrum import Spectrum, rank_one_update
from wardline.llm.whitening import (
    deduplicate_vectors,
    fit_whitening,
    identity_error,
    whiten,
)

SCHEMA = "vec_id long, embedding array<double>"
MAGNITUDES = st.sampled_from(
    [0, 1e-30, 1e-15, 1e-8, 0.3, 1, 1 + 2e-16, 1 + 1e-14, 1 + 1e-9, 7, 1e6]
)


def fit_dense_pca(vectors, n_components):
    """Return the mean, projection and variances from dense PCA, with each component's largest loading made positive."""
    variances, components = np.linalg.eigh(np.cov(vectors.T, bias=True))
    variances, components = (
        variances[::-1][:n_components],
        components[:, ::-1][:, :n_components],
    )
    signs = [np.sign(max(component, key=abs)) for component in components.T]
    return vectors.mean(axis=0), components * signs / np.sqrt(variances), variances


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.tuples(MAGNITUDES, MAGNITUDES, st.sampled_from([-1, 1])),
        min_size=1,
        max_size=9,
    )
)
def test_rank_one_update_is_accurate_for_equal_close_and_tiny_eigenvalues(entries):
    eigenvalues = np.sort([float(value) for value, _, _ in entries])
    row = np.array([z * sign for _, z, sign in entries])
    updated_eigenvalues, eigenvectors = rank_one_update(
        eigenvalues, np.eye(len(row)), row.astype(float)
    )
    matrix = np.diag(eigenvalues) + np.outer(row, row)
    assert (np.diff(updated_eigenvalues) >= 0).all()
    assert eigenvectors.T @ eigenvectors == pytest.approx(np.eye(len(row)), abs=1e-13)
    assert eigenvectors * updated_eigenvalues @ eigenvectors.T == pytest.approx(
        matrix, abs=1e-13 * np.abs(matrix).max()
    )


@pytest.mark.parametrize("block_rows", [1, 7, 200])
def test_spectrum_updates_and_merges_are_stable_with_large_mean(block_rows):
    rows = (
        np.random.default_rng(0).normal(size=(600, 12)) * np.logspace(0, -3, 12) + 1e6
    )
    partitions = [
        np.split(part, range(block_rows, len(part), block_rows))
        for part in np.split(rows, [1, 150])
    ]
    spectrum = reduce(
        Spectrum.merged,
        (
            reduce(Spectrum.with_rows, blocks, Spectrum.empty(12))
            for blocks in partitions
        ),
    )
    assert spectrum.n_rows == 600 and spectrum.mean == pytest.approx(
        rows.mean(axis=0), abs=1e-8
    )
    assert spectrum.values / 600 == pytest.approx(
        np.linalg.eigvalsh(np.cov(rows.T, bias=True)), rel=1e-6
    )


@pytest.mark.parametrize(("partitions", "block_rows"), [(1, 1), (11, 10_000)])
def test_fit_whitening_matches_dense_pca(frame, monkeypatch, partitions, block_rows):
    monkeypatch.setattr(whitening, "SPECTRA_PER_MERGE", 3)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 20)) @ rng.normal(size=(20, 20)) + 1e7
    embeddings = frame(enumerate(vectors.tolist()), SCHEMA).repartition(partitions)
    model, (mean, projection, variances) = fit_whitening(
        embeddings, 5, block_rows
    ), fit_dense_pca(vectors, 5)
    assert model.variances == pytest.approx(variances, rel=1e-12)
    assert model.explained == pytest.approx(variances / vectors.var(axis=0).sum())
    whitened = [
        row.whitened for row in whiten(embeddings, model).orderBy("vec_id").collect()
    ]
    assert np.array(whitened) == pytest.approx((vectors - mean) @ projection, abs=1e-7)
    assert (
        identity_error(embeddings, model)
        < 1e-12
        < identity_error(embeddings.filter("vec_id < 200"), model)
    )


def test_handles_duplicate_and_invalid_vectors(frame):
    valid_rows = [(1, [0.0, 5.0]), (1, [0.0, 5.0]), (1, [0.0, 5.0]), (None, [4.0, 5.0])]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
        [1e300, 0.0],
        [1.0] * 50_000,
    ]
    embeddings = frame([*valid_rows, *enumerate(invalid_vectors)], SCHEMA).selectExpr(
        "*", "1 size", "2 count", "3 whitened"
    )
    assert fit_whitening(embeddings).variances.tolist() == pytest.approx([3, 0])
    model = fit_whitening(deduplicate_vectors(embeddings))
    assert (model.n_vectors, model.explained.tolist()) == (2, pytest.approx([1, 0]))
    whitened = whiten(embeddings, model).selectExpr(
        "vec_id", "whitened[0]", "whitened[1]"
    )
    assert_rows_equal(whitened, [(1, -1.0, 0.0)] * 3 + [(None, 1.0, 0.0)])


def test_handles_equal_variances_identical_vectors_and_empty_input(frame):
    isotropic_df = frame(enumerate(np.vstack([np.eye(3), -np.eye(3)]).tolist()), SCHEMA)
    assert identity_error(isotropic_df, fit_whitening(isotropic_df, 2)) < 1e-14
    constant_df = frame([(1, [0.1, 0.7])] * 7, SCHEMA)
    assert_rows_equal(
        whiten(constant_df, fit_whitening(constant_df)).select("whitened"),
        [([0.0, 0.0],)] * 7,
    )
    empty_model = fit_whitening(frame([], SCHEMA))
    assert (
        whiten(isotropic_df, empty_model).count(),
        identity_error(isotropic_df, empty_model),
    ) == (0, 0)
    assert whiten(frame([], SCHEMA), fit_whitening(isotropic_df)).count() == 0


def test_whitened_embeddings_job_matches_dense_pca(spark, medium_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_table_rows(medium_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    mean, projection, _ = fit_dense_pca(np.unique(vectors, axis=0), 16)
    whitened = [
        row.whitened
        for row in queries.whitened_embeddings(spark, medium_dir)
        .orderBy("vec_id")
        .collect()
    ]
    assert np.array(whitened) == pytest.approx((vectors - mean) @ projection, abs=1e-9)
