"""Weighted k-means over all points, for one or several values of k.

MLlib's `KMeans` ignores weights during initialisation and rescans the data for every k. Here the initial centres come
from a weighted sketch, and each pass of Lloyd's algorithm over the data is shared by every k that has not converged.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.random import Generator, default_rng
from pyspark.sql import SparkSession

from itinera.operators.blocks import as_lists, lists_to_matrix
from itinera.operators.sampling import SEED
from itinera.operators.vectors.clustering import (
    Clustering,
    Moments,
    group_means,
    build_sketch,
    spread_seeds,
    with_nearest_distance,
)
from itinera.operators.vectors.distances import DistanceIndex
from itinera.operators.vectors.lloyd import Centres, Labels
from itinera.operators.vectors.points import Points
from itinera.sources.scratch import cached

CLUSTERS = 52
MAX_ITERATIONS = 200

# A fit has converged when at most this fraction of rows is closer to another cluster's mean than to their own.
TOLERANCE = 0.003
SKETCH_SIZE = 1024


def fit_kmeans(
    points: Points,
    k: int = CLUSTERS,
    seed: int = SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> Clustering:
    """Fit `k` clusters, or fewer if there are not enough distinct vectors."""
    return fit_kmeans_range(points, [k], seed, max_iterations, starts=4)[0]


def fit_kmeans_range(
    points: Points,
    ks: Sequence[int],
    seed: int = SEED,
    max_iterations: int = MAX_ITERATIONS,
    starts: int = 1,
) -> list[Clustering]:
    """Fit an independent model for each k, using the best of `starts` initialisations on the sketch."""
    if not points.count or not ks:
        return [Clustering.empty() for _ in ks]
    with cached(points.distinct):
        sketch_moments = build_sketch(
            points, max(SKETCH_SIZE, 8 * max(ks)), max(ks), seed
        ).moments
        fits = _run_distributed_lloyd(
            points,
            _starts(points.rows.sparkSession, sketch_moments, ks, seed, starts),
            max_iterations,
        )
    return [fits[k] for k in ks]


def _starts(
    spark: SparkSession, small: Moments, ks: Sequence[int], seed: int, starts: int
) -> dict[int, np.ndarray]:
    """Compute initial centres for each k from the sketch moments `small`. Multiple values of k run as Spark tasks."""

    def initialise_for_k(k: int) -> np.ndarray:
        return starting_centres(
            small.mean, small.weight, k, default_rng([seed, k]), starts
        )

    def initialise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for k in (
            k
            for batch in batches
            for task_id in batch["id"].to_pylist()
            for k in distinct_ks[task_id::num_tasks]
        ):
            centres = initialise_for_k(k)
            yield pa.record_batch(
                {"k": np.full(len(centres), k), "centre": as_lists(centres)}
            )

    distinct_ks = sorted(set(ks))
    if len(distinct_ks) == 1:
        return {ks[0]: initialise_for_k(ks[0])}
    num_tasks = min(len(distinct_ks), spark.sparkContext.defaultParallelism)
    centres_table = (
        spark.range(0, num_tasks, 1, num_tasks)
        .mapInArrow(initialise_partition, "k bigint, centre array<double>")
        .toArrow()
    )
    centres = lists_to_matrix(centres_table["centre"])
    centre_ks = centres_table["k"].to_numpy()
    return {k: centres[centre_ks == k] for k in distinct_ks}


def _run_distributed_lloyd(
    points: Points, centres: dict[int, np.ndarray], max_iterations: int
) -> dict[int, Clustering]:
    """Run Lloyd's algorithm on all points for every k. A fit is final once the next pass confirms convergence."""
    active_indexes = {
        k: DistanceIndex(initial_centres) for k, initial_centres in centres.items()
    }
    fits: dict[int, Clustering] = {}
    with Labels(points) as labels:
        while active_indexes and labels.passes < max_iterations:
            for k, (moments, reassigned_fraction) in labels.reassign(
                {k: Centres(index) for k, index in active_indexes.items()}
            ).items():
                index = active_indexes.pop(k)
                if reassigned_fraction > TOLERANCE or fits[k].k < len(index.targets):
                    fits[k] = Clustering.of(index.nearest, moments)
                    active_indexes[k] = DistanceIndex(_next_centres(points, moments))
    return fits


def starting_centres(
    vectors: np.ndarray, weights: np.ndarray, k: int, rng: Generator, starts: int
) -> np.ndarray:
    """Return up to `k` centres for a sketch or sample, from the best of `starts` k-means++ runs to convergence."""
    if len(vectors) <= k:
        return vectors
    index = DistanceIndex(vectors)
    fits = (
        _run_local_lloyd(index, weights, spread_seeds(index, weights, k, rng))
        for _ in range(starts)
    )
    return min(fits, key=lambda fit: fit[0])[1]


def _run_local_lloyd(
    index: DistanceIndex, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm in memory on `index.targets` and return the inertia and centres."""
    labels = None
    for _ in range(MAX_ITERATIONS):
        squared_distances = index.squares(centres)[0]
        previous_labels = labels
        labels = squared_distances.argmin(axis=0)
        if np.array_equal(labels, previous_labels) or len(np.unique(labels)) < len(
            centres
        ):
            break
        centres = group_means(index.targets, weights, labels, len(centres))
    return float(squared_distances.min(axis=0) @ weights), centres


def _next_centres(points: Points, moments: Moments) -> np.ndarray:
    """Return the cluster means, reinitialising empty clusters at the points furthest from the other centres."""
    centres = moments.mean.copy()
    is_empty = moments.weight == 0
    if is_empty.any():
        furthest_points = with_nearest_distance(
            points, DistanceIndex(centres[~is_empty])
        ).orderBy("gap", "id", ascending=False)
        centres[is_empty] = lists_to_matrix(
            furthest_points.limit(int(is_empty.sum())).toArrow()["vector"]
        )
    return centres
