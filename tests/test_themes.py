"""End-to-end tests for the jobs that cluster text and summarise the clusters."""

import re

import numpy as np
import pytest

from itinera.jobs.themes import find_dense_themes, find_theme_tree
from itinera.jobs.tuning import recommend_for_points
from itinera.plans import clustering
from itinera.plans.clustering_sql import PRICED_TEXTS_SQL
from itinera.plans.features import (
    estimate_k_range,
    lsa_vectors,
    read_documents,
    read_new_phrases,
)
from tests import brute_force
from tests.comparison import assert_matches_sql
from tests.rows import column, make_df, make_points


def test_assigns_new_phrases_to_nearest_stored_theme(spark, small_folder, warehouse):
    assigned_df = clustering.themes_of_new_phrases(spark, small_folder, warehouse.root)
    model = {
        term: factor * np.array(loadings)
        for term, factor, loadings in warehouse.read("lsa_model").collect()
    }
    texts = column(read_new_phrases(spark, small_folder), "text")
    vectors = [
        sum(
            (model.get(term, 0) for term in re.findall(r"\w\w+", text.lower())),
            np.zeros(50),
        )
        for text in texts
    ]
    centres = column(warehouse.read("themes"), "centre", "cluster")
    distances = brute_force.distances(brute_force.unit_rows(np.array(vectors)), centres)
    assert (column(assigned_df, "cluster") == distances.argmin(axis=1)).all()
    np.testing.assert_allclose(
        column(assigned_df, "distance"), distances.min(axis=1), atol=1e-9
    )


def test_all_noise_corpus_has_null_scores(spark, odd_folder, warehouse):
    assert set(
        column(
            find_dense_themes(read_documents(spark, odd_folder), warehouse), "cluster"
        )
    ) == {-1}
    assert tuple(warehouse.read("scores").first())[1:] == (None, None, None)


@pytest.mark.parametrize(
    ("query", "plain"),
    [
        (clustering.kmeans_sweep, brute_force.kmeans),
        (clustering.bisecting_sweep, brute_force.bisecting),
    ],
)
def test_sweep_covers_estimated_k_range(spark, small_folder, query, plain):
    rows = query(spark, small_folder).collect()
    estimate = estimate_k_range(spark, small_folder).first()
    vectors = column(lsa_vectors(spark, small_folder), "vector")
    assert [row.k for row in rows] == list(range(estimate.min_k, estimate.max_k + 1))
    for row in rows:
        between_ss = brute_force.inertia(vectors) - row.inertia
        within_ss = row.inertia
        assert row.calinski_harabasz == pytest.approx(
            between_ss / (row.k - 1) / (within_ss / (len(vectors) - row.k))
        )
    for row in rows[::20]:
        assert row.inertia <= 1.1 * brute_force.median_inertia(plain, vectors, row.k)


def test_recommended_k_and_radius_are_within_expected_ranges(spark, small_folder):
    recommendation = clustering.choose_elbow_and_radius(spark, small_folder).first()
    estimate = estimate_k_range(spark, small_folder).first()
    vectors = column(lsa_vectors(spark, small_folder), "vector")
    nearest_distances = np.sort(brute_force.distances(vectors, vectors))[:, 1]
    assert (
        estimate.min_k < recommendation.k < estimate.max_k
        and 0 < recommendation.radius < nearest_distances.max()
    )
    assert recommendation.share_within_radius == pytest.approx(
        (nearest_distances <= recommendation.radius + 1e-12).mean()
    )


@pytest.mark.parametrize(("outliers", "k"), [(10, 6), (400, 7)])
def test_recovers_known_radius_and_k_with_duplicates_and_outliers(spark, outliers, k):
    """The data has six dense clusters; with many outliers, a seventh, sparse cluster forms around the origin."""
    rng = np.random.default_rng(1)
    blobs = np.repeat(np.eye(20)[:6], 40, axis=0) + rng.normal(0, 0.002, (240, 20))
    vectors = np.vstack([blobs, *[blobs[:1]] * 500, rng.normal(0, 0.2, (outliers, 20))])
    recommendation = recommend_for_points(
        make_points(spark, vectors), range(2, 16)
    ).first()
    assert recommendation.radius == pytest.approx(
        np.sort(brute_force.distances(blobs, blobs))[1:, 1].max()
    )
    assert recommendation.k == k and recommendation.share_within_radius == 740 / len(
        vectors
    )


def test_theme_tree_repeats_deepest_level_when_k_exceeds_distinct_texts(
    spark, warehouse
):
    documents = make_df(
        spark, doc_id=[1, 2, 3, 4], text=["aa bb", "cc dd", "aa bb", "aa ee"]
    )
    paths = column(find_theme_tree(documents, warehouse, k=4), "path")
    assert paths.tolist() == [[0, 0, 0, 0], [0, 1, 1, 1], [0, 0, 0, 0], [0, 0, 2, 2]]
    assert find_theme_tree(documents.limit(0), warehouse).count() == 0


def test_urgency_theme_spend_reconciles_with_payments(spark, small_folder, warehouse):
    result = clustering.urgency_themes_with_spend(spark, small_folder, warehouse.root)
    assert_matches_sql(
        result.select("id_processo", "text", "paid"), PRICED_TEXTS_SQL, small_folder
    )
    trips = result.toPandas()
    assert (
        sorted(set(trips.cluster)) == list(range(52))
        and trips.groupby("text").cluster.nunique().max() == 1
    )
    np.testing.assert_allclose(
        trips.cluster_paid, trips.groupby("cluster").paid.transform("sum")
    )
    assert warehouse.read("theme_spend").count() == 52
