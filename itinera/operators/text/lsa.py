"""Latent semantic analysis (LSA): the leading right singular vectors of the uncentred TF-IDF matrix X.

These are the leading eigenvectors of the Gram matrix X^T X, which is a sum over documents and has one row per term. For
small vocabularies, executors compute it in a single pass. For larger ones, they multiply it by one block of vectors at
a time. If the vocabulary is too large to broadcast, those vectors and the model also stay distributed.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.functions.literals import create_small_df
from itinera.operators.blocks import (
    added_up,
    as_lists,
    lists_to_matrix,
    tree_aggregate,
    row_slices,
)
from itinera.operators.sampling import SEED
from itinera.operators.sizing import repartition_if_small
from itinera.operators.text.eigen import (
    OVERSAMPLING_DIMENSIONS,
    Sparse,
    leading_eigenpairs,
)
from itinera.operators.text.spread_basis import SpreadBasis
from itinera.operators.text.term_tables import NORM_EPSILON, LsaTable, TfidfTable
from itinera.operators.text.tfidf import (
    DOC_FREQ_BOUNDS,
    Shape,
    TfidfModel,
    fit_tfidf,
    load_tfidf,
)
from itinera.operators.vectors.points import Points
from itinera.session import run_concurrently
from itinera.sources.scratch import checkpointed, staged

DIMENSIONS = 50

# Compute the full Gram matrix only if it has at most this many elements.
NUMBERS_PER_PASS = 2**22

# Singular values below this fraction of the largest are treated as noise.
MIN_SINGULAR_VALUE = 1e-6


class Features(NamedTuple):
    """Text vectorisation settings: the embedding dimensions and the vocabulary limits."""

    dimensions: int = DIMENSIONS
    shares: tuple[float, float] = DOC_FREQ_BOUNDS
    max_terms: int | None = None


@dataclass(frozen=True)
class LsaModel:
    """An in-memory LSA model. `components` has shape (terms, dimensions); columns beyond the rank of X are zero."""

    tfidf: TfidfModel
    components: np.ndarray

    def narrowed(self, dimensions: int) -> "LsaModel":
        """Return the model truncated to its leading `dimensions` components."""
        return LsaModel(self.tfidf, self.components[:, :dimensions])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a (term, factor, loadings) DataFrame for storage."""
        return create_small_df(
            spark, {**self.tfidf.columns(), "loadings": as_lists(self.components)}
        )

    def embed(self, documents: DataFrame) -> DataFrame:
        """Add each document's L2-normalised `vector`, which is zero if all its terms are out of vocabulary."""
        return self.project(self.tfidf.transform(documents))

    def project(self, weighted: DataFrame) -> DataFrame:
        """Replace the sparse TF-IDF columns from `TfidfModel.transform` with the projected `vector`."""
        components = np.ascontiguousarray(self.components.T)

        @F.arrow_udf("array<double>")
        def project_batch(term_indices: pa.Array, weights: pa.Array) -> pa.Array:
            rows, columns, values = Sparse.of(term_indices, weights)
            # Sum each row independently and in term order, so identical texts get bitwise-identical vectors.
            vectors = np.column_stack(
                [
                    np.bincount(rows, values * component[columns], len(weights))
                    for component in components
                ]
            )
            norms = np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))
            unit_vectors = vectors / np.where(norms < NORM_EPSILON, np.inf, norms)
            # Round off floating-point error, so a text concatenated with itself also gets the same vector.
            return as_lists(unit_vectors.round(12) + 0.0)

        projected_df = weighted.withColumn(
            "vector", project_batch("term_indices", "weights")
        )
        return projected_df.drop("term_indices", "term_counts", "weights")

    def top_terms(
        self, centroids_df: DataFrame, k: int = 10, positive_only: bool = False
    ) -> DataFrame:
        """Map (cluster, centre) rows to term space and return (cluster, rank, term, weight) for their top `k` terms.

        Weights are compared to nine decimal places, with ties broken by term.
        """
        components = self.components
        terms = self.tfidf.columns()["term"]

        def rank_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[rows]
                for batch in batches
                for rows in row_slices(len(batch), len(terms))
            ):
                weights = lists_to_matrix(chunk["centre"]) @ components.T
                top_indices = np.argsort(-weights.round(9), axis=1, kind="stable")[
                    :, :k
                ]
                top_weights = np.take_along_axis(weights, top_indices, axis=1)
                row, rank = np.nonzero(
                    top_weights > (NORM_EPSILON if positive_only else -np.inf)
                )
                key_cols = {
                    "cluster": chunk["cluster"].take(row),
                    "rank": rank.astype(np.int32) + 1,
                }
                yield pa.record_batch(
                    {
                        **key_cols,
                        "term": terms.take(top_indices[row, rank]),
                        "weight": top_weights[row, rank],
                    }
                )

        schema = "cluster int, rank int, term string, weight double"
        return centroids_df.select("cluster", "centre").mapInArrow(rank_terms, schema)


@dataclass(frozen=True)
class Embedding:
    """A fitted model with its training corpus: sparse TF-IDF rows (`weighted`), `shape` and `explained_variance`."""

    model: LsaModel | LsaTable
    weighted: DataFrame
    shape: Shape
    explained_variance: DataFrame

    @cached_property
    def documents(self) -> DataFrame:
        """The training documents with their embedding `vector`."""
        return self.model.project(self.weighted)

    def points(self) -> Points:
        """Return the documents as points, deduplicating first because sparse rows are much smaller than vectors."""
        distinct_df = _without_copies(self.weighted)
        distinct_df = (
            staged(distinct_df) if isinstance(self.model, LsaTable) else distinct_df
        )
        return Points.of_groups(
            self.documents,
            self.model.project(distinct_df).withColumnRenamed("doc_id", "id"),
        )

    def narrowed(self, dimensions: int) -> "Embedding":
        """Return the embedding truncated to `dimensions`, equivalent to refitting with fewer dimensions."""
        variance_df = self.explained_variance.where(F.col("component") <= dimensions)
        return replace(
            self, model=self.model.narrowed(dimensions), explained_variance=variance_df
        )


class _FitResult(NamedTuple):
    """A fitted model, the sum and sum of squares of X along each significant component, and three totals over X."""

    model: LsaModel | LsaTable
    sums: np.ndarray
    squares: np.ndarray
    squared_column_sums: float
    square_sum: float
    non_zeros: int


def fit_embedding(
    documents: DataFrame, features: Features = Features(), seed: int = SEED
) -> Embedding:
    """Fit TF-IDF and LSA on all `documents` and embed them. Requires `doc_id` and `text` columns.

    The explained variance ratios are null if the TF-IDF matrix has no variance across documents.
    """
    documents = repartition_if_small(documents, "doc_id")
    tfidf = fit_tfidf(documents, features.shares, features.max_terms)
    weighted = checkpointed(tfidf.transform(documents))
    fit_lsa = _fit_table if isinstance(tfidf, TfidfTable) else _fit_model
    num_docs, fit = run_concurrently(
        documents.sparkSession,
        [weighted.count, lambda: fit_lsa(weighted, tfidf, features, seed)],
    )
    total_scatter = fit.square_sum - fit.squared_column_sums / max(num_docs, 1)
    ratios = (fit.squares - fit.sums**2 / max(num_docs, 1)) / (
        total_scatter if total_scatter > 1e-12 * fit.square_sum else np.nan
    )
    explained_variance = {
        "component": np.arange(1, len(ratios) + 1, dtype=np.int32),
        "singular_value": np.sqrt(fit.squares),
        "variance_ratio": pa.array(ratios, from_pandas=True),
        "cumulative_ratio": pa.array(ratios.cumsum(), from_pandas=True),
    }
    shape = Shape(num_docs, tfidf.width, fit.non_zeros)
    return Embedding(
        fit.model,
        weighted,
        shape,
        create_small_df(documents.sparkSession, explained_variance),
    )


def load_model(model_df: DataFrame) -> LsaModel | LsaTable:
    """Load a model from a (term, factor, loadings) DataFrame."""
    tfidf = load_tfidf(model_df)
    if isinstance(tfidf, TfidfTable):
        return LsaTable(tfidf, len(model_df.first().loadings))
    loadings = dict(model_df.select("term", "loadings").collect())
    return LsaModel(
        tfidf,
        (
            np.array([*map(loadings.get, tfidf.terms)])
            if loadings
            else np.zeros((0, DIMENSIONS))
        ),
    )


def _without_copies(weighted: DataFrame) -> DataFrame:
    """Deduplicate sparse rows, keeping the smallest `doc_id` and the document count as `weight`."""
    grouped = weighted.groupBy("term_indices", "weights")
    return grouped.agg(F.expr("min(doc_id) AS doc_id"), F.expr("count(*) AS weight"))


def _fit_model(
    weighted: DataFrame, tfidf: TfidfModel, features: Features, seed: int
) -> _FitResult:
    width = tfidf.width
    num_components = features.dimensions
    if not width:
        return _FitResult(
            LsaModel(tfidf, np.zeros((0, num_components))),
            np.zeros(0),
            np.zeros(0),
            0,
            0,
            0,
        )
    if width**2 <= NUMBERS_PER_PASS:
        gram, column_sums, *totals = _gram_times(weighted, width, None)
        eigvals, eigvecs = np.linalg.eigh(gram)
        eigvals = eigvals[::-1][:num_components]
        eigvecs = eigvecs[:, ::-1][:, :num_components]
    else:
        basis = _ShippedBasis(
            weighted,
            np.random.default_rng(seed).standard_normal(
                (width, num_components + OVERSAMPLING_DIMENSIONS)
            ),
        )
        eigvals, coeffs = leading_eigenpairs(basis, num_components)
        eigvecs, (column_sums, *totals) = basis.directions @ coeffs, basis.totals
    eigvals, eigvecs = _select_significant_components(
        eigvals,
        eigvecs
        * np.sign(eigvecs[np.abs(eigvecs).argmax(axis=0), np.arange(len(eigvals))]),
        num_components,
    )
    projected_sums = column_sums @ eigvecs[:, : len(eigvals)]
    return _FitResult(
        LsaModel(tfidf, eigvecs),
        projected_sums,
        eigvals,
        column_sums @ column_sums,
        *totals
    )


def _fit_table(
    weighted: DataFrame, tfidf: TfidfTable, features: Features, seed: int
) -> _FitResult:
    num_components = features.dimensions
    # A row scaled by the square root of its count contributes as much to X^T X as all its duplicates together.
    distinct_df = _without_copies(weighted).sortWithinPartitions("doc_id")
    sparse_df = distinct_df.selectExpr(
        "term_indices", "transform(weights, x -> x * sqrt(weight)) AS weights"
    )
    basis = SpreadBasis(
        sparse_df, tfidf.width, num_components + OVERSAMPLING_DIMENSIONS, seed
    )
    eigvals, coeffs = _select_significant_components(
        *leading_eigenpairs(basis, num_components), num_components
    )
    model_df = staged(tfidf.table.join(basis.mixed(coeffs), "term_index"))

    def summarise_batch(batch: pa.RecordBatch) -> tuple:
        sums, square_sums, counts = (
            batch[name].to_numpy() for name in ("sum", "square_sum", "size")
        )
        return (
            sums @ lists_to_matrix(batch["loadings"])[:, : len(eigvals)],
            sums @ sums,
            square_sums.sum(),
            int(counts.sum()),
        )

    entries_by_term = weighted.selectExpr(
        "inline(arrays_zip(term_indices, weights)) AS (term_index, x)"
    ).groupBy("term_index")
    term_stats_df = entries_by_term.agg(
        *map(F.expr, ("sum(x) AS sum", "sum(x * x) AS square_sum", "count(*) AS size"))
    )
    projected_sums, *totals = tree_aggregate(
        checkpointed(term_stats_df.join(model_df, "term_index")),
        summarise_batch,
        added_up,
    )
    return _FitResult(
        LsaTable(TfidfTable(model_df, tfidf.width), num_components),
        projected_sums,
        eigvals,
        *totals
    )


def _select_significant_components(
    eigvals: np.ndarray, eigvecs: np.ndarray, num_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues above the noise floor and their eigenvectors, zero-padded to `num_components` columns."""
    rank = np.count_nonzero(eigvals >= eigvals[0] * MIN_SINGULAR_VALUE**2)
    return eigvals[:rank], np.pad(
        eigvecs[:, :rank], ((0, 0), (0, num_components - rank))
    )


class _ShippedBasis:
    """A basis small enough to be held on the driver and sent to every task."""

    def __init__(self, weighted: DataFrame, directions: np.ndarray):
        self._weighted = weighted
        self.directions = directions
        self._image, *self.totals = _gram_times(weighted, len(directions), directions)

    def triangle(self) -> np.ndarray:
        return np.linalg.qr(np.hstack([self.directions, self._image]), "r")

    def advance(self, kept: np.ndarray, residual_coeffs: np.ndarray) -> None:
        residuals = np.hstack([self.directions, self._image]) @ residual_coeffs
        self._image = np.hstack(
            [
                self._image @ kept,
                _gram_times(self._weighted, len(residuals), residuals)[0],
            ]
        )
        self.directions = np.hstack([self.directions @ kept, residuals])


def _gram_times(
    weighted: DataFrame, width: int, directions: np.ndarray | None
) -> tuple:
    """Compute X^T X (times `directions`, if given) and X's column sums, sum of squares and nnz in a single pass."""

    def compute_dense_gram(batch: pa.RecordBatch) -> np.ndarray:
        rows, columns, values = Sparse.of(*batch.columns)
        dense = np.zeros((len(batch), width))
        dense[rows, columns] = values
        return dense.T @ dense

    def summarise_batch(batch: pa.RecordBatch) -> tuple:
        x = Sparse.of(*batch.columns)
        if directions is None:
            product = sum(
                compute_dense_gram(batch[rows])
                for rows in row_slices(len(batch), width)
            )
        else:
            product = x.gram_times(directions)
        return (
            product,
            np.bincount(x.columns, x.values, width),
            x.values @ x.values,
            len(x.values),
        )

    return tree_aggregate(
        weighted.select("term_indices", "weights"), summarise_batch, added_up
    )
