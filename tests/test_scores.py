import numpy as np
import pyarrow as pa
import pytest

from itinera.operators.vectors import centres
from itinera.operators.vectors.scores import score_clustering
from itinera.plans.clustering import read_points
from tests import brute_force
from tests.rows import column, vector_rows
from tests.shapes import crowds, grid


def make_labelled_df(spark, vectors, labels):
    return vector_rows(spark, np.c_[vectors], cluster=pa.array(labels, pa.int32()))


@pytest.mark.parametrize(
    ("line", "labels", "expected"),
    [
        (
            [0, 1, 3, 6, 7, 10],
            [0, 0, 0, 1, 1, 1],
            (13.333333, 0.614319, 18.05, 0.421053),
        ),
        ([0.1, 0.1, 0.1, 0.7], [5, 5, 5, -1], (0, 0.75, 1, 0)),
        ([0.1, 0.1, 0.1, 0.1], [0, 0, 0, 1], (0, 0, 1, 0)),
        ([1, 2], [0, 1], (0, 0, None, 0)),
        ([1, 3], [0, 0], (2, None, None, None)),
    ],
    ids=["by hand", "no spread", "coinciding means", "all alone", "one cluster"],
)
def test_clustering_scores_match_expected_values(spark, line, labels, expected):
    assert score_clustering(make_labelled_df(spark, line, labels)) == pytest.approx(
        expected, abs=1e-6
    )


def test_scores_match_brute_force_with_skewed_cluster_sizes(
    spark, small_tiles, no_broadcast
):
    vectors = crowds()
    labels = np.random.default_rng(0).integers(-50, 100, len(vectors)).clip(min=-1)
    expected = (
        brute_force.inertia(vectors, labels),
        brute_force.silhouettes(vectors, labels).mean(),
        brute_force.calinski_harabasz(vectors, labels),
        brute_force.davies_bouldin(vectors, labels),
    )
    assert score_clustering(make_labelled_df(spark, vectors, labels)) == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize("max_shared", [3, 1000])
def test_assigns_nearest_centre_with_shared_or_tiled_centres(
    spark, small_tiles, monkeypatch, max_shared
):
    monkeypatch.setattr(centres, "MAX_SHARED_CENTRES", max_shared)
    vectors = grid()
    centre_vectors = grid(seed=1)[:90]
    centres_df = vector_rows(spark, centre_vectors).selectExpr(
        "int(doc_id) AS cluster", "vector AS centre"
    )
    assigned_df = centres.assign_nearest_centre(
        vector_rows(spark, vectors), centres_df.repartition(3)
    )
    assert (
        column(assigned_df, "cluster")
        == brute_force.distances(vectors, centre_vectors).argmin(axis=1)
    ).all()
