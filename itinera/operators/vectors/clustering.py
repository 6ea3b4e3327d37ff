"""Shared components for centre-based clustering: per-cluster moments, fitted models and a small sketch of the data.

Their size depends on the number of clusters, never on the number of points.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.random import Generator, default_rng
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.functions.literals import create_small_df
from itinera.operators.blocks import (
    Block,
    Columns,
    batch_to_block,
    as_lists,
    lists_to_matrix,
    tree_aggregate,
    with_computed_columns,
)
from itinera.operators.vectors.distances import DistanceIndex, paired_distances
from itinera.operators.vectors.points import Points, collect_sample

# Maps each row of a matrix to its group index.
AssignmentRule = Callable[[np.ndarray], np.ndarray]

# A sketch has converged once the inertia with k centres is at least this fraction of the inertia with its base seeds.
CONVERGED_FRACTION = 0.8

_NO_ID = np.iinfo(np.int64).max


class Moments(NamedTuple):
    """Per-group total weight, mean, sum of squared distances to the mean, minimum id and distinct point count."""

    weight: np.ndarray
    mean: np.ndarray
    inertia: np.ndarray
    first_id: np.ndarray
    distinct: np.ndarray

    @classmethod
    def of_points(cls, block: Block) -> "Moments":
        """Create moments with one group per point."""
        num_points = len(block.id)
        return cls(
            block.weight.astype(float),
            block.vector,
            np.zeros(num_points),
            block.id,
            np.ones(num_points),
        )

    def pooled(self, labels: np.ndarray, num_groups: int) -> "Moments":
        """Merge groups that share a label, producing `num_groups` groups."""
        weight = np.bincount(labels, self.weight, num_groups)
        mean = group_means(self.mean, self.weight, labels, num_groups)
        offsets = self.mean - mean[labels]
        inertia = np.bincount(
            labels,
            self.inertia + self.weight * np.einsum("ij,ij->i", offsets, offsets),
            num_groups,
        )
        first_id = np.full(num_groups, _NO_ID)
        np.minimum.at(first_id, labels, self.first_id)
        return Moments(
            weight,
            mean,
            inertia,
            first_id,
            np.bincount(labels, self.distinct, num_groups),
        )

    def pick(self, groups: np.ndarray | list[int] | slice) -> "Moments":
        return Moments(*(column[groups] for column in self))


def group_means(
    vectors: np.ndarray, weights: np.ndarray, labels: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the weighted mean of each group, or zeros for an empty group."""
    dimensions = vectors.shape[1]
    group_weights = np.bincount(labels, weights, num_groups)
    normalised_weights = weights / np.where(group_weights > 0, group_weights, 1)[labels]
    flat_indices = (labels[:, None] * dimensions + np.arange(dimensions)).ravel()
    return np.bincount(
        flat_indices,
        (vectors * normalised_weights[:, None]).ravel(),
        num_groups * dimensions,
    ).reshape(num_groups, dimensions)


def combine_moments(left: tuple, right: tuple) -> Moments:
    """Merge partial moments computed for the same groups on two subsets of the data."""
    num_groups = len(left[0])
    return Moments(*map(np.concatenate, zip(left, right))).pooled(
        np.tile(np.arange(num_groups), 2), num_groups
    )


def compute_group_moments(
    points: Points, rule: AssignmentRule, num_groups: int
) -> Moments:
    """Compute the moments of the `num_groups` groups assigned by `rule` in a single pass."""

    def summarise_batch(batch: pa.RecordBatch) -> Moments:
        block = batch_to_block(batch)
        return Moments.of_points(block).pooled(rule(block.vector), num_groups)

    return Moments(*tree_aggregate(points.distinct, summarise_batch, combine_moments))


@dataclass(frozen=True)
class Clustering:
    """A fitted model. Clusters are numbered from 0 by smallest `doc_id`; `numbers` maps group indices to cluster ids."""

    rule: AssignmentRule
    numbers: np.ndarray
    moments: Moments

    @classmethod
    def of(cls, rule: AssignmentRule, moments: Moments) -> "Clustering":
        """Build a model from `rule` and its group moments. Empty groups are dropped and map to cluster -1."""
        non_empty_groups = np.flatnonzero(moments.weight > 0)
        non_empty_groups = non_empty_groups[
            np.argsort(moments.first_id[non_empty_groups])
        ]
        cluster_ids = np.full(len(moments.weight), -1, dtype=np.int32)
        cluster_ids[non_empty_groups] = np.arange(len(non_empty_groups))
        return cls(rule, cluster_ids, moments.pick(non_empty_groups))

    @classmethod
    def empty(cls) -> "Clustering":
        """Return the model for an empty dataset."""
        empty_moments = Moments(
            np.zeros(1), np.zeros((1, 0)), np.zeros(1), np.full(1, _NO_ID), np.zeros(1)
        )
        return cls.of(lambda vectors: np.zeros(len(vectors), dtype=int), empty_moments)

    @property
    def k(self) -> int:
        return len(self.moments.weight)

    @property
    def inertia(self) -> float:
        return float(self.moments.inertia.sum())

    def predict(self, vectors: np.ndarray) -> np.ndarray:
        return self.numbers[self.rule(vectors)]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `cluster` of each row's `vector` and its `distance` to the cluster mean, without a shuffle."""

        @F.arrow_udf("struct<cluster: int, distance: double>")
        def assign_clusters(column: pa.Array) -> pa.Array:
            vectors = lists_to_matrix(column)
            cluster_ids = self.predict(vectors)
            distances = paired_distances(vectors, self.moments.mean[cluster_ids])
            return pa.StructArray.from_arrays(
                [cluster_ids, distances], ["cluster", "distance"]
            )

        return df.withColumn("_placement", assign_clusters("vector")).select(
            *df.columns, "_placement.*"
        )

    def centres(self, spark: SparkSession) -> DataFrame:
        """Return (cluster, cluster_size, inertia, centre), where `centre` is the cluster mean."""
        columns = {
            "cluster": np.arange(self.k, dtype=np.int32),
            "cluster_size": self.moments.weight.astype(np.int64),
            "inertia": self.moments.inertia,
            "centre": as_lists(self.moments.mean),
        }
        return create_small_df(spark, columns)


def with_nearest_distance(points: Points, index: DistanceIndex) -> DataFrame:
    """Return the distinct points with `gap`, the distance to their nearest target in `index`."""

    def compute_nearest_distance(block: Block) -> Columns:
        return {
            "gap": paired_distances(
                block.vector, index.targets[index.nearest(block.vector)]
            )
        }

    return with_computed_columns(
        points.distinct, compute_nearest_distance, "gap double"
    )


def spread_seeds(
    index: DistanceIndex, weights: np.ndarray, k: int, rng: Generator
) -> np.ndarray:
    """Select `k` seeds with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each step samples a few candidates by weighted squared distance and keeps the one that minimises inertia.
    """
    seed_indices = []
    min_sq_distances = np.inf
    sampling_weights = weights
    for _ in range(k):
        candidates = rng.choice(
            len(sampling_weights),
            2 + int(math.log(k)) if seed_indices else 1,
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_sq_distances = np.minimum(
            min_sq_distances, index.distances(index.targets[candidates]) ** 2
        )
        best = (candidate_sq_distances @ weights).argmin()
        seed_indices.append(candidates[best])
        min_sq_distances = candidate_sq_distances[best]
        sampling_weights = weights * (min_sq_distances + np.finfo(float).tiny)
    return index.targets[seed_indices]


def build_sketch(points: Points, size: int, k: int, seed: int) -> Clustering:
    """Summarise all points as about `size` micro-clusters that can be merged into `k` good clusters.

    As in k-means|| (Bahmani et al., 2012), half of the seeds are sampled in proportion to their squared distance from
    the other half, the base seeds. This finds every group with a significant share of the inertia, but extreme outliers
    can mask closer ones. Masking is detected when `k` centres give much lower inertia than all the base seeds. Those
    centres are then added to the base seeds and sampling is repeated, once for each scale of outliers.
    """
    base_seeds = collect_sample(
        points.distinct, points.balanced_chance(size / 2), seed
    ).vector
    for attempt_seed in count(seed + 1):
        base_index = DistanceIndex(base_seeds)
        moments = compute_group_moments(points, base_index.nearest, len(base_seeds))
        total_cost = float(
            (
                moments.inertia
                + moments.weight * paired_distances(moments.mean, base_seeds) ** 2
            ).sum()
        )
        distant_sample = total_cost and collect_sample(
            with_nearest_distance(points, base_index),
            F.expr("weight * gap * gap") * (size / 2 / total_cost),
            attempt_seed,
        )
        if not distant_sample:
            return Clustering.of(base_index.nearest, moments)
        combined_index = DistanceIndex(np.vstack([base_seeds, distant_sample.vector]))
        sketch = Clustering.of(
            combined_index.nearest,
            compute_group_moments(
                points, combined_index.nearest, len(combined_index.targets)
            ),
        )
        means = sketch.moments.mean
        weights = sketch.moments.weight
        centres = spread_seeds(
            DistanceIndex(means), weights, min(k, sketch.k), default_rng(attempt_seed)
        )
        residual_inertia = (
            sketch.inertia
            + weights
            @ paired_distances(means, centres[DistanceIndex(centres).nearest(means)])
            ** 2
        )
        if (
            not sketch.inertia
            or residual_inertia >= CONVERGED_FRACTION * moments.inertia.sum()
        ):
            return sketch
        base_seeds = np.vstack([base_seeds, centres])
