"""Euclidean distance computations within a single task.

A matrix product computes all pairwise distances between two blocks quickly, but with rounding error. Where that error
could change a decision, such as a tie or a point exactly on the radius, the few ambiguous pairs are recomputed directly.
Results therefore do not depend on how rows are batched into blocks.
"""

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from itinera.operators.blocks import row_slices

# Lower bounds use enough principal axes to explain this fraction of the variance.
EXPLAINED_VARIANCE_TARGET = 0.95


class LeadingAxes:
    """Cheap single-precision lower bounds on the distances to a set of targets.

    Each vector is reduced to its projection onto the targets' leading principal axes plus the norm of the residual.
    The distance between two reduced vectors never exceeds the distance between the originals.
    """

    def __init__(self, targets: np.ndarray):
        self._mean = targets.mean(axis=0)
        centred = targets - self._mean
        self._unit = np.abs(centred).max() or 1.0
        variances, self._axes = np.linalg.eigh(
            centred.T / self._unit @ (centred / self._unit)
        )
        self._minor = np.searchsorted(
            variances.cumsum(), (1 - EXPLAINED_VARIANCE_TARGET) * variances.sum()
        )
        reduced, sq_norms = self._reduced(targets)
        self._right = -2 * reduced
        self._right[:, -3], self._right[:, -2] = 1, sq_norms

    def may_reach(
        self,
        vectors: np.ndarray,
        limits: np.ndarray,
        spreads: np.ndarray,
        target_spreads: np.ndarray,
    ) -> np.ndarray:
        """Return False where a pair's squared distance provably exceeds the vector's limit times their summed spreads."""
        with np.errstate(over="ignore", invalid="ignore"):
            left, sq_norms = self._reduced(vectors)
            tolerance = 8 * left.shape[1] * float(np.finfo(np.float32).eps)
            limits = limits / self._unit / self._unit * (1 + tolerance)
            query_terms = (
                sq_norms * (1 - tolerance)
                - limits * spreads
                - np.finfo(np.float32).tiny
            )
            left[:, -3], left[:, -2], left[:, -1], self._right[:, -1] = (
                query_terms,
                1 - tolerance,
                -limits,
                target_spreads,
            )
            is_candidate = left @ self._right.T <= 0
            # Never prune rows whose values could overflow single precision.
            is_candidate[~(np.abs(query_terms) + sq_norms + limits < 1e30)] = True
        return is_candidate

    def _reduced(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the single-precision reduced coordinates, padded with three spare columns, and their squared norms."""
        rotated = (vectors - self._mean) / self._unit @ self._axes
        residual, leading = np.hsplit(rotated, [self._minor])
        reduced = np.zeros((len(vectors), leading.shape[1] + 4), np.float32)
        reduced[:, 0], reduced[:, 1:-3] = (
            np.sqrt(np.einsum("ij,ij->i", residual, residual)),
            leading,
        )
        return reduced, np.einsum("ij,ij->i", rotated, rotated)


class DistanceIndex:
    """Computes distances from query vectors to a fixed set of `targets`."""

    def __init__(self, targets: np.ndarray):
        self.targets = targets
        # Rounding error grows with distance from the origin, so centre the coordinates on the targets.
        self._origin = np.median(targets[:: len(targets) // 32 + 1], axis=0)
        centred = targets - self._origin
        sq_norms = np.einsum("ij,ij->i", centred, centred)
        self._factor = np.column_stack(
            [-2 * centred, sq_norms, np.ones(len(targets))]
        ).T
        self._largest_norm = sq_norms.max()

    @cached_property
    def leading_axes(self) -> LeadingAxes:
        return LeadingAxes(self.targets)

    def squares(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all squared distances, one row per vector, and a per-row tolerance above twice their rounding error."""
        centred = vectors - self._origin
        sq_norms = np.einsum("ij,ij->i", centred, centred)
        tolerance = (
            8
            * (vectors.shape[1] + 2)
            * np.finfo(float).eps
            * (sq_norms + self._largest_norm)
        )
        return (
            np.column_stack([centred, np.ones(len(vectors)), sq_norms]) @ self._factor,
            tolerance[:, None],
        )

    def exact(
        self, vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        """Directly compute the distance from `vectors[rows[i]]` to `targets[columns[i]]` for each i."""
        chunks = row_slices(len(rows), 16 * vectors.shape[1])
        return np.concatenate(
            [
                [],
                *(
                    paired_distances(vectors[rows[chunk]], self.targets[columns[chunk]])
                    for chunk in chunks
                ),
            ]
        )

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the full distance matrix. Distances between identical vectors are exactly 0."""
        sq_distances, tolerance = self.squares(vectors)
        rows, columns = where(sq_distances <= 1e3 * tolerance)
        sq_distances[rows, columns] = self.exact(vectors, rows, columns) ** 2
        return np.sqrt(sq_distances, out=sq_distances)

    def within(self, vectors: np.ndarray, radius: float) -> np.ndarray:
        """Return a mask of the targets within `radius` (inclusive) of each vector."""
        return self.within_each(vectors, [radius])[0]

    def within_each(
        self, vectors: np.ndarray, radii: Sequence[float]
    ) -> list[np.ndarray]:
        """Return the `within` mask for each radius, using a single matrix product."""
        sq_distances, tolerance = self.squares(vectors)
        masks = [sq_distances <= radius**2 + tolerance for radius in radii]
        for radius, mask in zip(radii, masks):
            rows, columns = where(mask & (sq_distances >= radius**2 - tolerance))
            mask[rows, columns] = self.exact(vectors, rows, columns) <= radius
        return masks

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of each vector's nearest target, breaking ties by lowest index."""
        return np.concatenate(
            [
                self._nearest(vectors[rows])
                for rows in row_slices(len(vectors), len(self.targets))
            ]
        )

    def nearest_with_margin(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's `nearest` target and a lower bound on how much further away the second nearest is."""
        labels = np.empty(len(vectors), np.intp)
        margins = np.empty(len(vectors))
        for rows in row_slices(len(vectors), len(self.targets)):
            sq_distances, tolerance = self.squares(vectors[rows])
            labels[rows] = sq_distances.argmin(axis=1)
            nearest_entries = np.arange(len(sq_distances)), labels[rows]
            min_sq_distances, sq_distances[nearest_entries] = (
                sq_distances[nearest_entries],
                np.inf,
            )
            margins[rows] = np.sqrt(
                (sq_distances.min(axis=1) - tolerance[:, 0]).clip(min=0)
            ) - np.sqrt(min_sq_distances + tolerance[:, 0])
        if len(ambiguous_rows := np.flatnonzero(margins <= 0)):
            labels[ambiguous_rows] = self.nearest(vectors[ambiguous_rows])
        return labels, margins

    def few_nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the indices of each vector's `k` nearest targets, nearest first."""

        def find_k_nearest(batch: np.ndarray) -> np.ndarray:
            sq_distances, tolerance = self.squares(batch)
            rows, columns = where(
                sq_distances
                <= np.partition(sq_distances, k - 1)[:, [k - 1]] + tolerance
            )
            return columns[
                smallest_k_per_row(rows, self.exact(batch, rows, columns), columns, k)
            ].reshape(-1, k)

        return np.vstack(
            [
                find_k_nearest(vectors[rows])
                for rows in row_slices(len(vectors), len(self.targets))
            ]
        )

    def _nearest(self, vectors: np.ndarray) -> np.ndarray:
        sq_distances, tolerance = self.squares(vectors)
        rows, columns = where(
            sq_distances <= sq_distances.min(axis=1, keepdims=True) + tolerance
        )
        if len(rows) == len(vectors):
            return columns
        return columns[
            smallest_k_per_row(rows, self.exact(vectors, rows, columns), columns, 1)
        ]


def paired_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the distances between corresponding rows, summing in coordinate order for deterministic results."""
    return np.sqrt(np.square(left - right).cumsum(axis=1)[:, -1])


def where(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the true entries. Much faster than `np.nonzero` for sparse masks."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def count_per_row(mask: np.ndarray) -> np.ndarray:
    """Count the true entries in each row. Bit-packing the mask makes this several times faster."""
    return np.bitwise_count(np.packbits(mask, axis=1)).sum(axis=1)


def smallest_k_per_row(
    rows: np.ndarray, values: np.ndarray, tie_breakers: np.ndarray, k: int
) -> np.ndarray:
    """Return the positions of each row's `k` smallest (value, tie-breaker) pairs, sorted by row and then by pair."""
    order = np.lexsort((tie_breakers, values, rows))
    sorted_rows = rows[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_rows, sorted_rows) < k]
