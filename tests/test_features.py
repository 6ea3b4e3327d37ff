from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from itinera.operators.text import lsa, spread_basis, term_tables, tfidf
from itinera.operators.text.lsa import Features, fit_embedding, load_model
from itinera.operators.text.term_tables import LsaTable
from itinera.operators.text.tfidf import Shape, fit_tfidf, vocabulary
from itinera.operators.vectors import lloyd
from itinera.operators.vectors.distances import DistanceIndex
from itinera.plans.clustering import theme_settings_sweep
from itinera.plans.features import lsa_explained_variance, lsa_vectors, read_documents
from itinera.sources.scratch import get_checkpoint_dir
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.rows import column, make_df, make_points, tuples


def corpus(spark, texts):
    return make_df(spark, doc_id=range(len(texts)), text=texts)


def test_tfidf_weights_match_hand_computed_values(spark):
    documents = corpus(spark, ["aa bb BB", "aa bb", "aa cc bb", "aa cc dd"])
    model = fit_tfidf(documents, shares=(0.5, 0.75))
    assert model.terms == ["bb", "cc"] and model.factors == pytest.approx(
        [1.223144, 1.510826], abs=1e-6
    )
    weights = tuples(
        model.matrix(documents).selectExpr(
            "doc_id", "term", "term_count", "round(weight, 6)"
        )
    )
    two_term_weights = [(2, "bb", 1, 0.629228), (2, "cc", 1, 0.777221)]
    assert weights == [
        (0, "bb", 2, 1),
        (1, "bb", 1, 1),
        *two_term_weights,
        (3, "cc", 1, 1),
    ]


def test_document_frequency_bounds_are_inclusive_and_exact(spark):
    doc_freqs = {"under": 6, "least": 7, "most": 630, "over": 631}
    texts = [
        " ".join(term for term, count in doc_freqs.items() if n < count) or "-"
        for n in range(700)
    ]
    assert tuples(vocabulary(corpus(spark, texts), 700)) == [
        ("least", 0, 7, 7),
        ("most", 1, 630, 630),
    ]


def test_max_terms_keeps_most_frequent_terms(spark):
    documents = corpus(spark, ["zz bb cc", "zz cc bb aa", "zz"])
    assert tuples(vocabulary(documents, 3, (0, 1), max_terms=2)) == [
        ("bb", 0, 2, 2),
        ("zz", 1, 3, 3),
    ]
    assert fit_embedding(documents, Features(4, (0, 1), 2)).model.components.shape == (
        2,
        4,
    )


def test_distributed_vocabulary_model_matches_in_memory_model(spark, monkeypatch):
    rng = np.random.default_rng(2)
    texts = [
        " ".join(f"t{60 * int(n**0.5 // 2) + term}" for term in rng.zipf(1.5, 30) % 90)
        for n in range(200)
    ]
    documents = corpus(spark, [*texts, texts[0], "?"]).coalesce(2)
    config = Features(6, (0, 1))
    in_memory = fit_embedding(documents, config)
    monkeypatch.setattr(tfidf, "MAX_SHIPPED_TERMS", 100)
    monkeypatch.setattr(spread_basis, "STRIP_TERMS", 150)
    distributed = fit_embedding(documents, config)
    assert (
        isinstance(distributed.model, LsaTable) and distributed.shape == in_memory.shape
    )
    assert_same_rows(
        *(
            embedding.model.tfidf.matrix(documents).toArrow()
            for embedding in (distributed, in_memory)
        )
    )
    np.testing.assert_allclose(
        tuples(distributed.explained_variance),
        tuples(in_memory.explained_variance),
        atol=1e-7,
    )
    vectors, expected = (
        column(embedding.documents, "vector") for embedding in (distributed, in_memory)
    )
    np.testing.assert_allclose(vectors @ vectors.T, expected @ expected.T, atol=1e-5)
    reloaded = load_model(distributed.model.to_table(spark))
    assert (column(reloaded.embed(documents), "vector") == vectors).all() and (
        vectors[0] == vectors[-2]
    ).all()

    def get_top_terms(embedding) -> list[tuple]:
        centroids = embedding.documents.where("doc_id % 50 = 49").selectExpr(
            "int(doc_id) cluster", "vector centre"
        )
        return tuples(embedding.model.top_terms(centroids, 3).drop("weight"))

    assert get_top_terms(distributed) == get_top_terms(
        in_memory
    ) and distributed.points().weight == len(vectors)


def test_solver_converges_on_large_vocabulary_with_flat_spectrum(spark):
    rng = np.random.default_rng(1)
    texts = [
        " ".join(f"t{term}" for term in rng.choice(2600, 200, replace=False))
        for _ in range(400)
    ]
    terms, matrix = brute_force.tfidf(texts)
    expected = brute_force.unit_rows(
        matrix @ np.linalg.svd(matrix, full_matrices=False).Vh[:50].T
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lsa, "NUMBERS_PER_PASS", 1)
        vectors = column(
            lsa.fit_embedding(make_df(spark, doc_id=range(400), text=texts)).documents,
            "vector",
        )
    assert len(terms) > 2048
    np.testing.assert_allclose(vectors @ vectors.T, expected @ expected.T, atol=1e-3)


@pytest.mark.parametrize("numbers_per_pass", [1, lsa.NUMBERS_PER_PASS])
def test_lsa_vectors_match_full_svd(
    spark, medium_folder, warehouse, monkeypatch, numbers_per_pass
):
    monkeypatch.setattr(lsa, "NUMBERS_PER_PASS", numbers_per_pass)
    documents = read_documents(spark, medium_folder)
    texts = column(documents, "text")
    _, matrix = brute_force.tfidf(texts)
    expected = brute_force.unit_rows(
        matrix @ np.linalg.svd(matrix, full_matrices=False).Vh[:50].T
    )
    vectors = column(lsa_vectors(spark, medium_folder, warehouse.root), "vector")
    np.testing.assert_allclose(vectors @ vectors.T, expected @ expected.T, atol=1e-5)
    assert len({(text, *vector) for text, vector in zip(texts, vectors)}) == len(
        set(texts)
    )
    reloaded = load_model(warehouse.read("lsa_model"))
    assert (column(reloaded.embed(documents.repartition(3)), "vector") == vectors).all()


def test_explained_variance_matches_full_svd(spark, medium_folder):
    _, matrix = brute_force.tfidf(column(read_documents(spark, medium_folder), "text"))
    svd = np.linalg.svd(matrix, full_matrices=False)
    ratios = (matrix @ svd.Vh[:50].T).var(axis=0) / matrix.var(axis=0).sum()
    expected = np.column_stack([np.arange(1, 51), svd.S[:50], ratios, ratios.cumsum()])
    np.testing.assert_allclose(
        tuples(lsa_explained_variance(spark, medium_folder)), expected, rtol=1e-8
    )


def test_components_beyond_matrix_rank_are_zero(spark):
    embedding = fit_embedding(
        corpus(spark, ["aa bb", "aa bb aa bb aa bb", "cc dd", "?"])
    )
    vectors = column(embedding.documents, "vector")
    assert (
        vectors == np.array([np.eye(50)[0], np.eye(50)[0], np.eye(50)[1], np.zeros(50)])
    ).all()
    assert column(
        embedding.explained_variance, "cumulative_ratio", "component"
    ) == pytest.approx([4 / 7, 1])


def test_empty_vocabulary_produces_zero_vectors(spark):
    documents = corpus(spark, ["same", "same"])
    embedding = fit_embedding(documents)
    assert (
        column(embedding.documents, "vector") == np.zeros((2, 50))
    ).all() and embedding.explained_variance.isEmpty()
    assert embedding.model.tfidf.matrix(documents).isEmpty()
    assert (
        embedding.shape == Shape.of(documents) == (2, 0, 0)
        and embedding.shape.cluster_counts() == (None,) * 3
    )


def checkpoints(spark) -> set[Path]:
    return set(Path(urlparse(get_checkpoint_dir(spark)).path).glob("rdd-*"))


def test_distributed_basis_keeps_only_latest_checkpoint(spark):
    basis = spread_basis.SpreadBasis(
        make_df(spark, term_indices=[[0], [1]], weights=[[1.0], [2.0]]).coalesce(1),
        2,
        1,
        0,
    )
    initial_checkpoints = checkpoints(spark)
    for _ in range(3):
        basis.advance(np.zeros((1, 0)), np.array([[0.0], [1.0]]))
    assert len(checkpoints(spark) - initial_checkpoints) == 1
    initial_basis = np.random.default_rng([0, 0]).standard_normal((2, 1))
    np.testing.assert_allclose(
        column(basis.mixed(np.eye(1)), "loadings", "term_index"),
        initial_basis * [[1], [4**3]],
    )


def test_kmeans_iterations_clean_up_checkpoints(spark, monkeypatch):
    monkeypatch.setattr(lloyd, "PASSES_PER_CHECKPOINT", 2)
    points = make_points(spark, np.c_[[0.0, 1, 9]])
    initial_checkpoints = checkpoints(spark)
    with lloyd.Labels(points) as labels:
        for _ in range(5):
            moments, _ = labels.reassign(
                {2: lloyd.Centres(DistanceIndex(np.c_[[0.0, 9]]))}
            )[2]
        assert len(
            checkpoints(spark) - initial_checkpoints
        ) == 1 and moments.weight.tolist() == [2, 1]
    assert checkpoints(spark) <= initial_checkpoints and points.distinct.count() == 3


def test_blockwise_projection_matches_matrix_product(spark, monkeypatch):
    monkeypatch.setattr(term_tables, "BLOCK_DOCUMENTS", 1)
    terms = make_df(
        spark, term_index=[0, 1, 2], loadings=[[3.0, 0, 1], [0, 4, 1], [0, 0, 1]]
    )
    sparse_columns = {
        "term_indices": [[0, 1], [], [1], [2]],
        "weights": [[1.0, 1], [], [0.5], [1]],
    }
    df = make_df(spark, doc_id=range(4), note=["a", None, "c", "d"], **sparse_columns)
    projected_df = LsaTable(term_tables.TfidfTable(terms, 3), 2).project(df)
    assert tuples(projected_df) == [
        (0, "a", [0.6, 0.8]),
        (1, None, [0, 0]),
        (2, "c", [0, 1]),
        (3, "d", [0, 0]),
    ]
