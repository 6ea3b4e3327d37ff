import numpy as np
import pytest

from itinera.operators.vectors import dbscan, kmeans
from itinera.operators.vectors.bisecting import Tree, fit_bisection
from itinera.operators.vectors.distances import DistanceIndex
from itinera.operators.vectors.lloyd import Centres, Labels
from itinera.operators.vectors.points import Points
from itinera.plans import clustering
from tests import brute_force
from tests.rows import column, make_points


@pytest.fixture(scope="module")
def points(spark, medium_folder) -> Points:
    return clustering.read_points(spark, medium_folder)


@pytest.fixture(scope="module")
def vectors(points) -> np.ndarray:
    return column(points.rows, "vector")


def assert_valid_cluster_labels(
    vectors: np.ndarray, labels: np.ndarray, k: int
) -> None:
    assert (labels == brute_force.numbered(labels)).all() and labels.max() == k - 1
    assert len(np.unique(np.column_stack([vectors, labels]), axis=0)) == len(
        np.unique(vectors, axis=0)
    )


def test_kmeans_converges_with_inertia_close_to_reference(
    spark, medium_folder, warehouse, vectors
):
    result = clustering.kmeans_vectors(spark, medium_folder, warehouse.root)
    labels = column(result, "cluster")
    assert_valid_cluster_labels(vectors, labels, 52)
    centroids = brute_force.means(vectors, labels)
    distances = brute_force.distances(vectors, centroids)
    np.testing.assert_allclose(
        column(warehouse.read("centres"), "centre", "cluster"), centroids, atol=1e-12
    )
    np.testing.assert_allclose(
        column(result, "distance"),
        distances[np.arange(len(labels)), labels],
        atol=1e-12,
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 1 - kmeans.TOLERANCE
    assert brute_force.inertia(vectors, labels) <= 1.05 * brute_force.median_inertia(
        brute_force.kmeans, vectors, 52
    )


def test_bisecting_kmeans_splits_highest_inertia_cluster(spark, medium_folder, vectors):
    result = clustering.bisecting_kmeans_vectors(spark, medium_folder)
    labels = column(result, "cluster")
    paths = column(result, "split_path")
    assert_valid_cluster_labels(vectors, labels, 42)
    assert (brute_force.numbered(paths) == labels).all()
    internal_paths = {path[:depth] for path in paths for depth in range(len(path))}
    assert len(internal_paths) == 41 and not internal_paths & set(paths)
    inertias = {
        path: brute_force.inertia(vectors[np.char.startswith(paths, path)])
        for path in internal_paths | set(paths)
    }
    assert max(inertias[path] for path in paths) <= min(
        inertias[path] for path in internal_paths
    )
    reference_inertia = brute_force.median_inertia(brute_force.bisecting, vectors, 42)
    assert brute_force.inertia(vectors, labels) <= 1.05 * reference_inertia


@pytest.mark.parametrize("scales", [{1: 20, 0.05: 20}, {30: 14, 1: 14, 0.03: 14}])
@pytest.mark.parametrize(("fit", "k"), [(kmeans.fit_kmeans, 52)])
def test_outliers_at_multiple_scales_form_singleton_clusters(spark, scales, fit, k):
    rng = np.random.default_rng(1)
    offsets = [
        distance * brute_force.unit_rows(rng.normal(size=(count, 50)))
        for distance, count in scales.items()
    ]
    vectors = np.eye(50)[0] + np.vstack([rng.normal(0, 1e-5, (20_000, 50)), *offsets])
    cluster_sizes = np.bincount(
        labels := fit(make_points(spark, vectors), k).predict(vectors)
    )
    assert (cluster_sizes[labels[20_000:]] == 1).all()
    assert brute_force.inertia(vectors, labels) <= brute_force.inertia(vectors[:20_000])


def test_ward_hierarchy_costs_match_sequential_merging(spark, small_folder):
    vectors = column(clustering.read_points(spark, small_folder).rows, "vector")
    merges = clustering.ward_hierarchy(spark, small_folder)
    np.testing.assert_allclose(
        column(merges, "cost", "cost"), brute_force.ward(vectors, 1)[1], atol=1e-12
    )
    assert column(merges, "size", "cost")[-1] == len(vectors)


def test_margin_pruning_skips_distance_computations_without_changing_labels(
    points, vectors
):
    unique_vectors = np.unique(vectors, axis=0)
    centre_index = DistanceIndex(np.unique(vectors, axis=0)[::40])
    with Labels(points) as labels:
        for _ in range(12):
            moments, _ = labels.reassign({0: Centres(centre_index)})[0]
            np.testing.assert_allclose(
                moments.mean,
                brute_force.means(vectors, centre_index.nearest(vectors)),
                atol=1e-12,
            )
            centre_index = DistanceIndex(moments.mean)
    assert labels.distances < 0.85 * labels.passes * len(unique_vectors) * len(
        centre_index.targets
    )


def test_margin_pruning_skips_tree_traversals_without_changing_leaves(points, vectors):
    def find_leaf_path(vector: np.ndarray, tree: Tree, path: str = "") -> str:
        while path in tree.splits:
            path += str(
                np.linalg.norm(tree.splits[path].targets - vector, axis=1).argmin()
            )
        return path

    def perturb_centres(centres: DistanceIndex, noise_scale: float) -> DistanceIndex:
        return DistanceIndex(
            centres.targets + rng.normal(0, noise_scale, centres.targets.shape)
        )

    rng, tree, distance_counts = (
        np.random.default_rng(2),
        fit_bisection(points, 12).tree,
        [0],
    )
    with Labels(points) as labels:
        for noise_scale in (0, 3e-2, 3e-3, 3e-4, 3e-5, 0):
            tree = Tree(
                {
                    path: perturb_centres(centres, noise_scale)
                    for path, centres in tree.splits.items()
                }
            )
            moments, _ = labels.reassign({0: tree})[0]
            paths = [find_leaf_path(vector, tree) for vector in vectors]
            assert moments.weight.tolist() == [
                paths.count(leaf) for leaf in tree.leaves
            ]
            distance_counts.append(labels.distances)
    full_pass_count, *_, small_shift_count, no_shift_count = np.diff(distance_counts)
    assert small_shift_count < full_pass_count / 10 and no_shift_count == 0


def test_kmeans_reinitialises_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "starting_centres", lambda *_: np.array([[0.0], [1000.0], [2000.0]])
    )
    assert (
        kmeans.fit_kmeans(make_points(spark, np.c_[[0, 1, 10, 11, 20, 21]]), 3).k == 3
    )
