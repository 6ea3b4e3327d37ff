import tracemalloc
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from itinera.operators.vectors.dbscan import DensityForest, core_points, dbscan
from itinera.operators.vectors.distances import LeadingAxes
from itinera.operators.vectors.neighbours import distance_curve, nearest_neighbours
from itinera.operators.vectors.tiles import compare_all_pairs
from itinera.plans.clustering import approx_nearest_neighbours, read_points
from tests import brute_force
from tests.rows import column, make_points, tuples
from tests.shapes import crowds, grid, spirals
from tests.traffic import measure_stage_metric

pytestmark = pytest.mark.usefixtures("small_tiles")


def lists(neighbours, column_name: str, k: int) -> np.ndarray:
    ordered = neighbours.sort_by([("doc_id", "ascending"), ("rank", "ascending")])
    assert (ordered["rank"].to_numpy().reshape(-1, k) == np.arange(1, k + 1)).all()
    return ordered[column_name].to_numpy().reshape(-1, k)


@pytest.mark.parametrize("shape", [crowds, grid, spirals])
def test_exact_knn_matches_brute_force_and_breaks_ties_by_id(spark, shape):
    vectors = shape()
    distances = brute_force.distances(vectors, vectors)
    results = nearest_neighbours(make_points(spark, vectors), k=9).toArrow()
    assert (
        lists(results, "neighbour_id", 9) == np.argsort(distances, kind="stable")[:, :9]
    ).all()
    np.testing.assert_allclose(
        lists(results, "distance", 9), np.sort(distances)[:, :9], rtol=1e-12
    )


@pytest.mark.parametrize("recall", [None, 0.9])
def test_knn_handles_fewer_than_k_points(spark, recall):
    results = nearest_neighbours(make_points(spark, [[0], [3]]), recall=recall)
    assert tuples(results) == [(0, 1, 0, 0), (0, 2, 1, 3), (1, 1, 1, 0), (1, 2, 0, 3)]


def test_approximate_knn_has_exact_distances_and_high_recall(spark, medium_folder):
    points_df = read_points(spark, medium_folder).rows
    ids = column(points_df, "doc_id")
    vectors = column(points_df, "vector")
    distances = brute_force.distances(vectors, vectors)
    results = approx_nearest_neighbours(spark, medium_folder).toArrow()
    knn_indices = np.searchsorted(ids, lists(results, "neighbour_id", 99))
    knn_distances = lists(results, "distance", 99)
    assert (np.diff(np.sort(knn_indices)) > 0).all() and (
        np.diff(knn_distances) >= 0
    ).all()
    np.testing.assert_allclose(
        knn_distances, np.take_along_axis(distances, knn_indices, axis=1), atol=1e-12
    )
    hits = knn_distances <= np.sort(distances)[:, [98]] + 1e-12
    assert (
        0.9 <= hits.mean() < 1
        and hits[(distances == 0).sum(axis=1) == 1].mean() >= 0.88
    )


@pytest.mark.parametrize("neighbour", [1, 4])
def test_distance_curve_matches_brute_force(spark, neighbour):
    vectors = crowds()
    expected = np.sort(np.sort(brute_force.distances(vectors, vectors))[:, neighbour])
    curve = distance_curve(make_points(spark, vectors), neighbour)
    np.testing.assert_allclose(column(curve, "distance", "rank"), expected)


def test_approximate_distance_curve_is_tight_upper_bound_on_exact_curve(spark):
    vectors = crowds()
    exact = np.sort(np.sort(brute_force.distances(vectors, vectors))[:, 1])
    approx = column(
        distance_curve(make_points(spark, vectors), recall=0.99), "distance", "rank"
    )
    assert (approx >= exact - 1e-12).all() and approx.sum() < 1.02 * exact.sum()


def test_distance_curve_is_empty_for_single_point(spark):
    assert distance_curve(make_points(spark, [[1, 2]])).isEmpty()


def test_tiles_are_bounded_cover_each_pair_once_and_ignore_input_order(spark):
    points = make_points(spark, np.c_[range(200)]).distinct

    def get_tile_ids(queries, targets, distance_index):
        return {"visitors": [queries.id], "members": [targets.id]}

    schema = "visitors array<bigint>, members array<bigint>"
    tiles, reordered_tiles = (
        tuples(compare_all_pairs(df, df, 200, 200, get_tile_ids, schema))
        for df in (points, points.orderBy("id", ascending=False).checkpoint())
    )
    assert (
        tiles == reordered_tiles
        and max(len(side) for tile in tiles for side in tile) < 60
    )
    assert sorted(pair for tile in tiles for pair in product(*tile)) == list(
        product(range(200), repeat=2)
    )


@pytest.mark.parametrize(
    ("shape", "radius", "least"), [(crowds, 0.12, 8), (grid, 1, 7), (spirals, 0.7, 5)]
)
def test_dbscan_matches_sequential_reference(spark, shape, radius, least):
    vectors = shape()
    labels, counts = brute_force.dbscan(vectors, radius, least)
    point_types = np.where(
        counts >= least, "core", np.where(labels < 0, "noise", "border")
    )
    assert labels.max() > 0 and len(set(point_types)) == 3
    points = make_points(spark, vectors)
    assert (column(core_points(points, radius, least), "neighbours") == counts).all()
    assert tuples(dbscan(points, radius, least).drop("vector")) == list(
        zip(range(len(vectors)), labels, point_types)
    )


def test_single_density_forest_matches_dbscan_at_every_radius(spark):
    vectors = np.vstack([spirals(), crowds(dimensions=2) + 20])
    radii = [0.02, 0.4, 0.7, 1.5]
    forest = DensityForest.grow(make_points(spark, vectors), radii, 5)
    for radius in radii:
        labels, counts = brute_force.dbscan(vectors, radius, 5)
        results = tuples(
            forest.cut(radius).selectExpr("doc_id", "cluster", "kind = 'core'")
        )
        assert results == list(zip(range(len(vectors)), labels, counts >= 5))


@pytest.mark.parametrize("scale", [1e-30, 1, 1e30])
def test_principal_axes_bound_prunes_most_pairs_without_false_negatives(scale):
    rng = np.random.default_rng(0)
    vectors, targets = (
        rng.normal(size=(2, 300, 50)) * 0.8 ** np.arange(50) + 1000
    ) * scale
    vectors[0], spreads = vectors[0] * 1e25, rng.uniform(0.01, 1, (2, 300))
    scaled_sq_distances = brute_force.distances(vectors, targets) ** 2 / np.add.outer(
        *spreads
    )
    thresholds = np.append(np.sort(scaled_sq_distances)[:-1, 2], np.inf)
    candidate_mask = LeadingAxes(targets).may_reach(vectors, thresholds, *spreads)
    assert (
        candidate_mask[scaled_sq_distances <= thresholds[:, None]].all()
        and candidate_mask.mean() < 0.05
    )


def test_border_point_gets_lowest_cluster_id_without_merging_clusters(spark):
    coordinates = [2, 1, 2, 2, 0, -1, -2, -2, -2, 20]
    assignments = dbscan(
        make_points(spark, np.c_[coordinates]), radius=1, min_neighbours=4
    )
    assert column(assignments, "cluster").tolist() == [0, 0, 0, 0, 0, 1, 1, 1, 1, -1]


def test_isolated_points_are_not_shuffled_to_every_cell(spark):
    vectors = np.random.default_rng(0).normal(size=(500, 50))
    points = make_points(spark, vectors)
    assert (
        vectors.nbytes
        < measure_stage_metric(spark, lambda: nearest_neighbours(points, k=3).collect())
        < 10 * vectors.nbytes
    )


def test_distance_curve_is_exact_across_bundles_with_bounded_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr("itinera.operators.vectors.tiles.MAX_BUNDLE", 90)
    vectors = np.random.default_rng(1).normal(size=(400, 50))
    curve = []
    points = make_points(spark, vectors)
    shuffle_bytes = measure_stage_metric(
        spark, lambda: curve.extend(column(distance_curve(points), "distance", "rank"))
    )
    np.testing.assert_allclose(
        curve, np.sort(np.sort(brute_force.distances(vectors, vectors))[:, 1])
    )
    assert shuffle_bytes < 8 * vectors.nbytes


def test_distance_curve_does_not_shuffle_candidates_from_every_cell(spark):
    vectors = np.random.default_rng(2).normal(size=(480, 50))
    curve = []
    points = make_points(spark, vectors)

    def collect_curve() -> None:
        curve.extend(column(distance_curve(points, neighbour=12), "distance", "rank"))

    assert measure_stage_metric(spark, collect_curve, "shuffleWriteRecords") < 25 * len(
        vectors
    )
    np.testing.assert_allclose(
        curve, np.sort(np.sort(brute_force.distances(vectors, vectors))[:, 12])
    )


def test_principal_axes_bound_uses_updated_spreads_without_copying_targets():
    targets = np.random.default_rng(0).normal(size=(4000, 50))
    bound = LeadingAxes(targets)
    query_args = (targets[:4], np.ones(4), np.ones(4))
    assert bound.may_reach(*query_args, np.full(4000, 1e3)).all()
    tracemalloc.start()
    candidate_mask = bound.may_reach(*query_args, np.ones(4000))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        peak_bytes < targets.nbytes / 4
        and (candidate_mask == np.eye(4, 4000, dtype=bool)).all()
    )
