"""Bisecting k-means: repeatedly split the highest-inertia cluster with 2-means until there are k clusters.

MLlib's `BisectingKMeans` splits level by level and by size, which produces different clusters. Splitting sequentially
would scan the data hundreds of times. Since each split depends only on its own cluster's points, a tree of candidate
splits is instead initialised on a sketch and then fitted to all points at once. The exact inertias then determine
which splits the sequential algorithm would choose, and the tree is extended wherever more are needed.
A point is reassigned only when the splits on its path have moved by more than its margin.
"""

import heapq
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import functions as F

from itinera.operators.blocks import Block, Columns, with_computed_columns
from itinera.operators.sampling import SEED
from itinera.operators.vectors.clustering import Clustering, Moments, build_sketch
from itinera.operators.vectors.distances import DistanceIndex, paired_distances
from itinera.operators.vectors.kmeans import MAX_ITERATIONS, starting_centres
from itinera.operators.vectors.lloyd import Centres, Labels
from itinera.operators.vectors.points import Points, collect_sample
from itinera.sources.scratch import cached

CLUSTERS = 42

# The tree has converged when at most this fraction of rows would change side at any of the many splits on their path.
TOLERANCE = 0.01
# Approximate total size of the sketch or sample used to initialise splits, and the minimum sample size per leaf.
SAMPLE_SIZE, MIN_LEAF_SAMPLE = 2048, 96
# Number of candidate splits to initialise for each split still needed.
SPLIT_OVERPROVISION_FACTOR = 1.3

# Cluster moments and weighted samples, keyed by node path (one `0` or `1` per ancestor split).
Nodes = dict[str, Moments]
Samples = dict[str, tuple[np.ndarray, np.ndarray]]


class Tree:
    """A binary cluster tree. `splits` maps the path of each split cluster to its two child centres."""

    def __init__(self, splits: dict[str, DistanceIndex]):
        self.splits = splits
        self.leaves = sorted(
            {"", *(path + side for path in splits for side in "01")} - splits.keys()
        )
        self.size = len(self.leaves)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's index into `leaves`, following the nearer centre at each split."""
        return self.place(vectors)[0]

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each vector's leaf, its minimum margin along the path, and the number of distances computed."""
        rows_by_path = {"": np.arange(len(vectors))}
        margins = np.full(len(vectors), np.inf)
        num_distances = 0
        for path in sorted(self.splits):
            rows = rows_by_path.pop(path)
            sides, split_margins = self.splits[path].nearest_with_margin(vectors[rows])
            rows_by_path[path + "0"], rows_by_path[path + "1"] = (
                rows[sides == 0],
                rows[sides == 1],
            )
            margins[rows], num_distances = np.minimum(
                margins[rows], split_margins
            ), num_distances + 2 * len(rows)
        labels = np.empty(len(vectors), dtype=np.int64)
        for index, path in enumerate(self.leaves):
            labels[rows_by_path[path]] = index
        return labels, margins, num_distances

    def margin_losses(self, previous: "Tree") -> np.ndarray:
        """Return each leaf's maximum margin loss at any ancestor split since `previous`, a tree of the same shape."""
        losses = {"": 0.0}
        for path in sorted(self.splits):
            split_losses = Centres(self.splits[path]).margin_losses(
                Centres(previous.splits[path])
            )
            losses[path + "0"], losses[path + "1"] = np.maximum(
                split_losses, losses.pop(path)
            )
        return np.array([losses[path] for path in self.leaves])

    def node_moments(self, leaf_moments: Moments) -> Nodes:
        """Aggregate the leaf moments bottom-up to get the moments of every node."""
        nodes = {
            path: leaf_moments.pick([index]) for index, path in enumerate(self.leaves)
        }
        for path in sorted(self.splits, reverse=True):
            nodes[path] = _sides(nodes, path).pooled(np.zeros(2, dtype=int), 1)
        return nodes


@dataclass(frozen=True)
class Bisection:
    """A fitted `tree`, the moments of its `nodes`, and the `order` in which its splits are applied."""

    tree: Tree
    nodes: Nodes
    order: list[str]

    def cut(self, k: int) -> Clustering:
        """Return the clustering after `k` - 1 splits."""
        tree = self._pruned(k)
        return (
            Clustering.of(tree.leaf_of, _stack_moments(self.nodes, tree.leaves))
            if self.nodes
            else Clustering.empty()
        )

    def paths(self, k: int) -> list[str]:
        """Return the path of each cluster in `cut(k)`."""
        leaves = self._pruned(k).leaves
        return [leaves[leaf] for leaf in np.argsort(self.cut(k).numbers)]

    def _pruned(self, k: int) -> Tree:
        return Tree({path: self.tree.splits[path] for path in self.order[: k - 1]})


def fit_bisection(
    points: Points,
    k: int = CLUSTERS,
    seed: int = SEED,
    max_iterations: int = MAX_ITERATIONS,
) -> Bisection:
    """Split until there are `k` clusters or one per distinct vector. The result can be cut at any smaller `k`."""
    if not points.count:
        return Bisection(Tree({}), {}, [])
    with cached(points.distinct):
        sketch_moments = build_sketch(points, SAMPLE_SIZE, k, seed).moments
        tree, samples, remaining_splits = (
            Tree({}),
            {"": (sketch_moments.mean, sketch_moments.weight)},
            k - 1,
        )
        for iteration in range(2 * k):
            new_splits = _start_splits(
                samples,
                math.ceil(SPLIT_OVERPROVISION_FACTOR * remaining_splits),
                seed + iteration,
            )
            tree, nodes = _fit_splits(points, tree, new_splits, max_iterations)
            order, unsplit_paths = _greedy_split_order(tree, nodes, k)
            if not unsplit_paths:
                return Bisection(tree, nodes, order)
            samples = _sample_leaves(
                points, tree, nodes, unsplit_paths, seed + iteration
            )
            remaining_splits = k - 1 - order.index(unsplit_paths[0])
    raise RuntimeError(
        "The vectors are too close to each other to be split any further"
    )


def _greedy_split_order(
    tree: Tree, nodes: Nodes, k: int
) -> tuple[list[str], list[str]]:
    """Return the first `k` - 1 clusters to split, highest inertia first, and the subset not yet split in `tree`."""
    order, heap = [], [(0.0, "")]
    while heap and len(order) < k - 1:
        _, path = heapq.heappop(heap)
        if nodes[path].distinct[0] > 1:
            order.append(path)
        if path in tree.splits:
            for child in (path + "0", path + "1"):
                heapq.heappush(heap, (-nodes[child].inertia[0], child))
    return order, [path for path in order if path not in tree.splits]


def _sample_leaves(
    points: Points, tree: Tree, nodes: Nodes, paths: list[str], seed: int
) -> Samples:
    """Draw an importance sample from each leaf in `paths`, favouring points with high weight or far from the mean."""
    leaf_moments = _stack_moments(nodes, tree.leaves)
    sample_sizes = np.isin(tree.leaves, paths) * max(
        SAMPLE_SIZE / len(paths), MIN_LEAF_SAMPLE
    )

    def compute_sampling_rates(block: Block) -> Columns:
        leaf = tree.leaf_of(block.vector)
        cost = (
            block.weight * paired_distances(block.vector, leaf_moments.mean[leaf]) ** 2
        )
        cost_fraction = cost / leaf_moments.inertia[leaf].clip(min=np.finfo(float).tiny)
        importance = (
            1 / leaf_moments.distinct[leaf]
            + block.weight / leaf_moments.weight[leaf]
            + cost_fraction
        )
        return {"leaf": leaf, "odds": sample_sizes[leaf] * importance / 3}

    sample = collect_sample(
        with_computed_columns(
            points.distinct, compute_sampling_rates, "leaf bigint, odds double"
        ),
        F.col("odds"),
        seed,
    )
    leaf_masks = {path: sample.leaf == tree.leaves.index(path) for path in paths}
    return {
        path: (sample.vector[mask], (sample.weight / sample.chance)[mask])
        for path, mask in leaf_masks.items()
    }


def _start_splits(
    samples: Samples, max_splits: int, seed: int
) -> dict[str, DistanceIndex]:
    """Initialise centres for up to `max_splits` splits: the sampled leaves, then their highest-inertia descendants."""
    rng, splits = np.random.default_rng(seed), {}
    heap = [(-np.inf, path) for path in sorted(samples)]
    while heap and len(splits) < max_splits:
        _, path = heapq.heappop(heap)
        vectors, weights = samples[path]
        if len(vectors) < 2:
            continue
        splits[path] = centres = DistanceIndex(
            starting_centres(vectors, weights, 2, rng, starts=3)
        )
        sides = centres.nearest(vectors)
        costs = weights * paired_distances(vectors, centres.targets[sides]) ** 2
        for side in (0, 1):
            samples[f"{path}{side}"] = vectors[sides == side], weights[sides == side]
            heapq.heappush(heap, (-costs[sides == side].sum(), f"{path}{side}"))
    return splits


def _fit_splits(
    points: Points,
    base_tree: Tree,
    new_splits: dict[str, DistanceIndex],
    max_iterations: int,
) -> tuple[Tree, Nodes]:
    """Fit all `new_splits` at once by running 2-means on all points. Splits with an empty child are dropped."""
    tree, nodes, candidate_tree = None, {}, Tree(base_tree.splits | new_splits)
    with Labels(points) as labels:
        while labels.passes < max_iterations:
            moments, reassigned_fraction = labels.reassign({0: candidate_tree})[0]
            if reassigned_fraction <= TOLERANCE:
                break
            tree, nodes = candidate_tree, candidate_tree.node_moments(moments)
            child_moments = {path: _sides(nodes, path) for path in new_splits}
            candidate_tree = Tree(
                tree.splits
                | {
                    path: DistanceIndex(pair.mean)
                    for path, pair in child_moments.items()
                    if pair.weight.all()
                }
            )
    degenerate_paths = tuple(
        path for path in new_splits if not _sides(nodes, path).weight.all()
    )
    return (
        Tree(
            {
                path: centres
                for path, centres in tree.splits.items()
                if not path.startswith(degenerate_paths)
            }
        ),
        nodes,
    )


def _sides(nodes: Nodes, path: str) -> Moments:
    return _stack_moments(nodes, [path + "0", path + "1"])


def _stack_moments(nodes: Nodes, paths: Sequence[str]) -> Moments:
    return Moments(*map(np.concatenate, zip(*(nodes[path] for path in paths))))
