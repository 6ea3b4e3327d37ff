"""Synthetic point sets that cover hard cases for nearest-neighbour search and clustering."""

import numpy as np


def crowds(seed: int = 0, dimensions: int = 8) -> np.ndarray:
    """Generate near-duplicate clusters, noise, zero vectors, and one vector repeated in a third of all rows."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, dimensions))
    clusters = [
        centre + rng.normal(size=(40, dimensions)) * 0.01 * (n + 1)
        for n, centre in enumerate(centres)
    ]
    zeros = np.zeros((3, dimensions)) * [[1], [-1], [1]]
    return rng.permutation(
        np.vstack(
            [*clusters, rng.normal(size=(100, dimensions)), zeros, *[centres[0]] * 150]
        )
    )


def grid(seed: int = 0) -> np.ndarray:
    """Generate integer grid points far from the origin, with many duplicates and tied distances."""
    return np.random.default_rng(seed).integers(0, 18, size=(300, 2)) + 1e6


def spirals(seed: int = 0) -> np.ndarray:
    """Generate two thin, interleaved spirals with background noise and one distant outlier."""
    rng = np.random.default_rng(seed)
    angles = np.sqrt(np.linspace(4, 120, 200))
    arm = np.column_stack([angles * np.cos(angles), angles * np.sin(angles)])
    points = rng.permutation(
        np.vstack([arm, -arm, rng.uniform(-12, 12, (25, 2)), [[1e5, 0]]])
    )
    return points + rng.normal(0, 0.01, points.shape)
