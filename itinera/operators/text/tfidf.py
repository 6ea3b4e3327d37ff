"""Vocabulary selection and TF-IDF weighting for a corpus."""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.functions import cells
from itinera.functions.literals import create_small_df, word_array
from itinera.functions.text import terms
from itinera.operators.ranking import with_sequence_number
from itinera.operators.text.frequencies import word_counts
from itinera.operators.text.term_tables import TfidfTable

# Inclusive document frequency bounds for vocabulary terms, as fractions of the corpus.
DOC_FREQ_BOUNDS = (0.01, 0.9)

# Maximum vocabulary size to send to every task. Larger vocabularies are kept as a table and joined.
MAX_SHIPPED_TERMS = 2**14


def to_documents(rows: DataFrame, column: str = "text") -> DataFrame:
    """Drop rows where `column` is missing and rename it to `text`."""
    return rows.where(cells.is_present(column)).withColumnRenamed(column, "text")


def vocabulary(
    documents: DataFrame,
    n_documents: int,
    shares: tuple[float, float] = DOC_FREQ_BOUNDS,
    max_terms: int | None = None,
) -> DataFrame:
    """Return (term, term_index, df, occurrences) for terms within the document frequency bounds, indexed from 0.

    If `max_terms` is set, keep only that many terms with the highest document frequency, breaking ties by term.
    """
    indexed_df = with_sequence_number(
        _kept_terms(documents, n_documents, shares, max_terms),
        ["term"],
        "term_index",
        start=0,
    )
    return indexed_df.selectExpr(
        "term", "int(term_index) AS term_index", "df", "occurrences"
    )


def _kept_terms(
    documents: DataFrame,
    n_documents: int,
    shares: tuple[float, float] = DOC_FREQ_BOUNDS,
    max_terms: int | None = None,
) -> DataFrame:
    min_doc_freq, max_doc_freq = (
        Fraction(str(share)) * n_documents for share in shares
    )
    counts_df = word_counts(documents.select(terms("text").alias("words")))
    vocab_df = counts_df.where(
        f"texts BETWEEN {math.ceil(min_doc_freq)}L AND {math.floor(max_doc_freq)}L"
    )
    vocab_df = vocab_df.selectExpr("word AS term", "texts AS df", "occurrences")
    if max_terms is None:
        return vocab_df
    return (
        with_sequence_number(vocab_df, [F.desc("df"), "term"], "rank")
        .where(F.col("rank") <= max_terms)
        .drop("rank")
    )


class Shape(NamedTuple):
    """Dimensions of a document-term matrix. `non_zeros` is the number of distinct (document, term) pairs."""

    n_documents: int
    n_terms: int
    non_zeros: int

    @classmethod
    def of(cls, documents: DataFrame) -> "Shape":
        n_documents = documents.count()
        return cls(
            n_documents,
            *_kept_terms(documents, n_documents)
            .selectExpr("count(*)", "nvl(sum(df), 0)")
            .first(),
        )

    def cluster_counts(self) -> tuple[int, int, int] | tuple[None, None, None]:
        """Return the estimated cluster count t and the search bounds t // 2 and 3 * t.

        Sparser matrices yield more clusters: t = documents * terms / non-zeros (Can and Ozkarahan, 1990).
        """
        if not self.non_zeros:
            return None, None, None
        estimate = self.n_documents * self.n_terms // self.non_zeros
        return estimate, estimate // 2, 3 * estimate


@dataclass(frozen=True)
class TfidfModel:
    """Fitted vocabulary in index order, with each term's smoothed IDF factor: ln((1 + n) / (1 + df)) + 1."""

    terms: list[str]
    factors: np.ndarray

    @property
    def width(self) -> int:
        return len(self.terms)

    def columns(self) -> dict[str, pa.Array]:
        return {
            "term": pa.array(self.terms, pa.string()),
            "factor": pa.array(self.factors),
        }

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a (term, factor) DataFrame for storage."""
        return create_small_df(spark, self.columns())

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add sparse vector columns without a shuffle: `term_indices`, `term_counts` and unit-norm `weights`."""
        vocab, idf = self._never_empty()
        stages = (
            CountVectorizerModel.from_vocabulary(
                vocab, inputCol="_terms", outputCol="_counts"
            ),
            ElementwiseProduct(scalingVec=idf, inputCol="_counts", outputCol="_raw"),
            Normalizer(inputCol="_raw", outputCol="_unit"),
        )
        features_df = documents.withColumn("_terms", terms("text"))
        for stage in stages:
            features_df = stage.transform(features_df)
        return features_df.withColumns(
            {name: F.unwrap_udt(name) for name in ("_counts", "_unit")}
        ).selectExpr(
            *documents.columns,
            "_counts.indices AS term_indices",
            "_counts.values AS term_counts",
            "_unit.values AS weights",
        )

    def matrix(self, documents: DataFrame) -> DataFrame:
        """Return one (doc_id, term, term_count, weight) row for each vocabulary term in each document."""
        entry_expr = "inline(arrays_zip(term_indices, term_counts, weights)) AS (position, count, weight)"
        term_expr = f"{word_array(self._never_empty()[0])}[position] AS term"
        entries_df = self.transform(documents).selectExpr("doc_id", entry_expr)
        return entries_df.selectExpr(
            "doc_id", term_expr, "bigint(count) AS term_count", "weight"
        )

    def _never_empty(self) -> tuple[list[str], np.ndarray]:
        """Return the terms and factors. MLlib rejects an empty vocabulary, so fall back to "-", which is never a term."""
        return (self.terms, self.factors) if self.terms else (["-"], np.ones(1))


def fit_tfidf(
    documents: DataFrame,
    shares: tuple[float, float] = DOC_FREQ_BOUNDS,
    max_terms: int | None = None,
) -> TfidfModel | TfidfTable:
    """Fit a TF-IDF model on the documents' `vocabulary`, which can be of any size."""
    n_documents = documents.count()
    vocab_df = _kept_terms(documents, n_documents, shares, max_terms)
    return load_tfidf(
        vocab_df.selectExpr("term", f"ln({n_documents + 1}D / (df + 1)) + 1 AS factor")
    )


def load_tfidf(idf_df: DataFrame) -> TfidfModel | TfidfTable:
    """Load a TF-IDF model from a (term, factor) DataFrame."""
    idf_rows = sorted(
        idf_df.select("term", "factor").limit(MAX_SHIPPED_TERMS + 1).collect()
    )
    if len(idf_rows) > MAX_SHIPPED_TERMS:
        return TfidfTable.of(idf_df)
    return TfidfModel(
        [term for term, _ in idf_rows],
        np.array([factor for _, factor in idf_rows], dtype=float),
    )
