"""Incremental eigendecomposition of a scatter matrix using rank-one updates, without materializing the matrix.

In the current eigenbasis, adding a row z gives diag(d) + z z'. Its eigenvalues are the roots of the secular
equation 1 + sum(z_i^2 / (d_i - x)) = 0 (Bunch, Nielsen and Sorensen, 1978), and its eigenvectors are computed from
the roots in a way that preserves orthogonality (Gu and Eisenstat, 1994).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Values below this threshold, relative to the scale of the matrix, are treated as zero.
RELATIVE_TOLERANCE = 8 * np.finfo(float).eps


def _deflate(
    eigenvalues: np.ndarray, eigenvectors: np.ndarray, row: np.ndarray
) -> np.ndarray:
    """Deflate the update, modifying `eigenvectors` and `row` in place, and return the active eigenpair indices.

    An eigenpair is unchanged if `row` has a negligible component along it. For repeated eigenvalues, a Householder
    reflection concentrates that component in a single eigenvector.
    """
    active = np.flatnonzero(np.abs(row) * np.linalg.norm(row) > RELATIVE_TOLERANCE)
    starts = np.flatnonzero(
        np.diff(eigenvalues[active], prepend=-1) > RELATIVE_TOLERANCE
    )
    ends = np.append(starts, len(active))[1:]
    for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
        cluster = active[start:end]
        normal = row[cluster]
        row[cluster[-1]] = -np.copysign(np.linalg.norm(normal), normal[-1])
        normal[-1] -= row[cluster[-1]]
        eigenvectors[:, cluster] -= np.outer(
            eigenvectors[:, cluster] @ normal, 2 * normal / (normal @ normal)
        )
    return active[ends - 1]


def _solve_secular_equation(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Solve for all roots at once and return `pole - root`, indexed by (root, pole).

    Root j lies between pole j and the next pole. It is computed as an offset from the nearer one, so tiny gaps keep
    full precision. Iterations use Li's two-pole "middle way" method, with bisection if a step leaves the bracket.
    """
    index = np.arange(len(poles))
    widths = np.diff(poles, append=poles[-1])
    widths[-1] = 4 * weights.sum()
    in_lower_half = (
        1 + (weights / (poles - poles[:, None] - widths[:, None] / 2)).sum(axis=1) >= 0
    )
    shifted_poles = poles - poles[index + ~in_lower_half, None]
    lower = np.where(in_lower_half, 0, -widths)
    left_pole = lower
    right_pole = lower + widths
    upper = lower + widths
    offset = lower + widths / 2
    left_mask = np.tri(len(poles))
    while True:
        gaps = shifted_poles - offset[:, None]
        terms = weights / gaps
        residual = 1 + terms.sum(axis=1)
        slopes = terms / gaps
        lower = np.where(residual < 0, offset, lower)
        upper = np.where(residual < 0, upper, offset)
        slope = slopes.sum(axis=1)
        left_slope = (slopes * left_mask).sum(axis=1)
        left_gap = left_pole - offset
        right_gap = right_pole - offset
        a = (left_gap + right_gap) * residual - left_gap * right_gap * slope
        b = left_gap * right_gap * residual
        c = residual - left_gap * left_slope - right_gap * (slope - left_slope)
        with np.errstate(divide="ignore", invalid="ignore"):
            sqrt_discriminant = np.sqrt(np.abs(a * a - 4 * b * c))
            trial = offset + np.where(
                a <= 0,
                (a - sqrt_discriminant) / (2 * c),
                2 * b / (a + sqrt_discriminant),
            )
        trial = np.where((lower < trial) & (trial < upper), trial, (lower + upper) / 2)
        unconverged = (
            (np.abs(residual) > RELATIVE_TOLERANCE * (1 + np.abs(terms).sum(axis=1)))
            & (lower < trial)
            & (trial < upper)
        )
        if not unconverged.any():
            return gaps
        offset = np.where(unconverged, trial, offset)


def rank_one_update(
    eigenvalues: np.ndarray, eigenvectors: np.ndarray, row: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues (ascending) and eigenvectors (as columns) after adding the outer product of `row`."""
    if not row @ row:
        return eigenvalues, eigenvectors
    scale = max(eigenvalues[-1], row @ row)
    eigenvalues, eigenvectors, row = (
        eigenvalues / scale,
        eigenvectors.copy(),
        row @ eigenvectors / np.sqrt(scale),
    )
    if len(active := _deflate(eigenvalues, eigenvectors, row)):
        poles = eigenvalues[active]
        gaps = _solve_secular_equation(poles, row[active] ** 2)
        # Reconstruct the update vector for which the computed roots are exact.
        corrected_row = np.copysign(
            np.sqrt(
                (gaps / (poles - poles[:, None] - np.eye(len(poles)))).prod(axis=0)
            ),
            row[active],
        )
        new_basis = corrected_row / gaps
        eigenvalues[active] = poles - gaps.diagonal()
        eigenvectors[:, active] = eigenvectors[:, active] @ (
            new_basis.T / np.linalg.norm(new_basis, axis=1)
        )
    order = np.argsort(eigenvalues, kind="stable")
    return eigenvalues[order] * scale, eigenvectors[:, order]


class Spectrum(NamedTuple):
    """The row count and mean of a dataset, and the eigenpairs of its mean-centred scatter matrix."""

    n_rows: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    @classmethod
    def from_bytes(cls, data: bytes, dimensions: int) -> Spectrum:
        flat_values = np.frombuffer(data)
        rows = flat_values[1:].reshape(-1, dimensions)
        return cls(int(flat_values[0]), rows[0], rows[1], rows[2:])

    def to_bytes(self) -> bytes:
        return np.concatenate(
            [[self.n_rows], self.mean, self.values, self.vectors.ravel()]
        ).tobytes()

    def with_rows(self, rows: np.ndarray) -> Spectrum:
        """Return the spectrum after adding `rows`. A single row is one update, by its deviation from the running mean.

        A batch is centred and reduced by QR decomposition to at most one row per dimension, preserving its scatter.
        """
        shifted = rows - rows[0]
        shifted_mean = shifted.mean(axis=0)
        return self._updated(
            len(rows), rows[0] + shifted_mean, np.linalg.qr(shifted - shifted_mean, "r")
        )

    def merged(self, other: Spectrum) -> Spectrum:
        """Return the spectrum of the combined datasets, applying one rank-one update per eigenpair of `other`."""
        return self._updated(
            other.n_rows, other.mean, (other.vectors * np.sqrt(other.values)).T
        )

    def _updated(
        self, n_rows: int, mean: np.ndarray, scatter_factor: np.ndarray
    ) -> Spectrum:
        total_rows = self.n_rows + n_rows
        mean_delta = mean - self.mean
        eigenvalues = self.values
        eigenvectors = self.vectors
        for row in (
            *scatter_factor,
            np.sqrt(self.n_rows * n_rows / total_rows) * mean_delta,
        ):
            eigenvalues, eigenvectors = rank_one_update(eigenvalues, eigenvectors, row)
        return Spectrum(
            total_rows,
            self.mean + n_rows / total_rows * mean_delta,
            eigenvalues,
            eigenvectors,
        )
