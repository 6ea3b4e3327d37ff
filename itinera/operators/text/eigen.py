"""Block eigensolver for the leading eigenvectors of the Gram matrix X^T X of a sparse matrix X.

Implements LOBPCG (Knyazev, 2001). The solver never accesses the basis vectors directly. It uses only the small R factor
from a QR decomposition of the basis and its image, which preserves all inner products, and supplies the coefficients of
the linear combinations that form the next basis. The basis can therefore stay distributed across the executors.
"""

from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa

from itinera.operators.blocks import row_slices

# Convergence threshold for an eigenvector's residual, relative to its eigenvalue. Keeps document dot products within
# 1e-3 of the exact values, unless the last requested eigenvalue and the next agree to about four digits.
RESIDUAL_TOLERANCE = 1e-7

# Extra vectors per block, beyond the number of requested components.
OVERSAMPLING_DIMENSIONS = 16


class Sparse(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, indices: pa.Array, values: pa.Array) -> "Sparse":
        """Build a matrix from per-row lists of column indices and values."""
        rows = np.repeat(np.arange(len(values)), values.value_lengths().to_numpy())
        return cls(rows, indices.flatten().to_numpy(), values.flatten().to_numpy())

    def times(self, dense: np.ndarray, num_rows: int) -> np.ndarray:
        product = np.zeros((num_rows, dense.shape[1]))
        for chunk in row_slices(len(self.rows), 8 * dense.shape[1]):
            rows = self.rows[chunk]
            offsets = np.flatnonzero(np.diff(rows, prepend=-1))
            product[rows[offsets]] += np.add.reduceat(
                dense[self.columns[chunk]] * self.values[chunk, None], offsets
            )
        return product

    def gram_times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply X^T X by `dense`, at a cost that scales with the number of non-zero entries."""
        order = np.argsort(self.columns, kind="stable")
        transposed = Sparse(self.columns[order], self.rows[order], self.values[order])
        return transposed.times(
            self.times(dense, self.rows.max(initial=0) + 1), len(dense)
        )


class Basis(Protocol):
    """A matrix of basis vectors S, with one row per term, and its image X^T X S."""

    def triangle(self) -> np.ndarray:
        """Return the R factor of the QR decomposition of [S, image]."""

    def advance(self, kept: np.ndarray, residual_coeffs: np.ndarray) -> None:
        """Replace S with `[S @ kept, [S, image] @ residual_coeffs]` and update its image."""


def leading_eigenpairs(
    basis: Basis, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate from a one-block basis to convergence; return the eigenvalues and the eigenvectors' coefficients in S.

    The leading eigenvalue estimates are non-decreasing and bounded, so also stopping when they no longer increase
    guarantees termination for any spectrum.
    """
    block_size = num_components + OVERSAMPLING_DIMENSIONS
    previous_sum = 0.0
    while True:
        directions, image = np.hsplit(basis.triangle(), 2)
        transform = _orthonormalising_transform(directions, 1e-8)
        orthonormal_basis = directions @ transform
        eigvals, eigvecs = np.linalg.eigh(orthonormal_basis.T @ image @ transform)
        eigvals = eigvals[::-1][:block_size]
        eigvecs = eigvecs[:, ::-1][:, :block_size]
        ritz_coeffs = transform @ eigvecs
        leading_eigvals = eigvals[:num_components]
        residuals = image @ ritz_coeffs - directions @ ritz_coeffs * eigvals
        noise_floor = 1e-13 * eigvals[0]
        unconverged = (
            np.linalg.norm(residuals, axis=0)
            > RESIDUAL_TOLERANCE * eigvals + noise_floor
        )
        if (
            not unconverged[:num_components].any()
            or leading_eigvals.sum() <= previous_sum
        ):
            return leading_eigvals, ritz_coeffs[:, :num_components]
        previous_sum = leading_eigvals.sum()
        # Put the current Ritz vectors first, then the previous iteration's vectors orthogonalised against them.
        kept = (
            transform
            @ np.linalg.qr(
                np.hstack([eigvecs, orthonormal_basis.T @ directions[:, :block_size]])
            ).Q
        )
        residual_coeffs = np.vstack([-ritz_coeffs * eigvals, ritz_coeffs])[
            :, unconverged
        ] @ _orthonormalising_transform(residuals[:, unconverged], 1e-6)
        basis.advance(kept, residual_coeffs)


def _orthonormalising_transform(matrix: np.ndarray, rtol: float) -> np.ndarray:
    """Return T such that `matrix @ T` is orthonormal, dropping singular values up to `rtol` times the largest."""
    _, singular_values, vt = np.linalg.svd(matrix, full_matrices=False)
    significant = singular_values > rtol * singular_values[0]
    return vt[significant].T / singular_values[significant]
