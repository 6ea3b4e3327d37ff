"""Table-backed TF-IDF and LSA models, applied with joins when the vocabulary is too large to send to every task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from itinera.functions.text import terms
from itinera.operators.blocks import as_lists, lists_to_matrix, row_slices
from itinera.operators.joins import lookup
from itinera.operators.ranking import top_k_per_group, with_sequence_number
from itinera.operators.text.eigen import Sparse
from itinera.sources.scratch import staged

# Norms and weights below this threshold are treated as zero.
NORM_EPSILON = 1e-9

# Approximate number of documents a task vectorizes at once.
BLOCK_DOCUMENTS = 2**15


@dataclass(frozen=True)
class TfidfTable:
    """`TfidfModel` backed by a (term, term_index, factor) `table` with `width` rows. Document ids must be unique."""

    table: DataFrame
    width: int

    @classmethod
    def of(cls, idf_df: DataFrame) -> "TfidfTable":
        table = staged(with_sequence_number(idf_df, ["term"], "term_index", start=0))
        return cls(table, table.count())

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self.table.select("term", "factor")

    def transform(self, documents: DataFrame) -> DataFrame:
        fields = {
            "term_indices": "term_index",
            "term_counts": "term_count",
            "weights": "weight",
        }
        array_exprs = (
            f"coalesce(_entries.{field}, array()) AS {name}"
            for name, field in fields.items()
        )
        return documents.join(self._entries(documents), "doc_id", "left").selectExpr(
            *documents.columns, *array_exprs
        )

    def matrix(self, documents: DataFrame) -> DataFrame:
        return (
            self._entries(documents)
            .selectExpr("doc_id", "inline(_entries)")
            .drop("term_index")
        )

    def _entries(self, documents: DataFrame) -> DataFrame:
        tokens_df = documents.select("doc_id", F.explode(terms("text")).alias("term"))
        matched_df = lookup(
            staged(tokens_df.groupBy("doc_id", "term").count()),
            self.table,
            "term",
            "doc_id",
            "inner",
        )
        entries_agg = F.expr(
            "sort_array(collect_list(struct(term_index, term, count, count * factor AS raw))) AS listed"
        )
        with_norm_df = _with_norm(
            matched_df.groupBy("doc_id").agg(entries_agg), "listed.raw"
        )
        entry_expr = "struct(x.term_index AS term_index, x.term AS term, x.count AS term_count, x.raw / length AS weight)"
        return with_norm_df.selectExpr(
            "doc_id", f"transform(listed, x -> {entry_expr}) AS _entries"
        )


@dataclass(frozen=True)
class LsaTable:
    """Table-backed `LsaModel`. The `tfidf` table also holds term `loadings` for at least `dimensions` components."""

    tfidf: TfidfTable
    dimensions: int

    def narrowed(self, dimensions: int) -> "LsaTable":
        return LsaTable(self.tfidf, dimensions)

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self._terms().select("term", "factor", "loadings")

    def embed(self, documents: DataFrame) -> DataFrame:
        return self.project(staged(self.tfidf.transform(documents)))

    def project(self, tfidf_df: DataFrame) -> DataFrame:
        """Equivalent to `LsaModel.project`. Each term's loadings are sent once per block, not once per document."""
        n_blocks = max(-(-tfidf_df.count() // BLOCK_DOCUMENTS), 1)
        blocked_df = tfidf_df.withColumn(
            "_block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))
        )
        block_terms_df = staged(
            blocked_df.selectExpr(
                "_block", "explode(term_indices) AS term_index"
            ).distinct()
        )
        loadings_df = lookup(
            block_terms_df,
            self._terms().select("term_index", "loadings"),
            "term_index",
            None,
            "inner",
        )
        passthrough_schema = tfidf_df.drop(
            "term_indices", "term_counts", "weights", "vector"
        ).schema
        dimensions = self.dimensions
        schema = StructType(
            [*passthrough_schema, StructField("vector", ArrayType(DoubleType()))]
        )
        arrow_schema = to_arrow_schema(schema)

        def project_block(documents: pa.Table, term_loadings: pa.Table) -> pa.Table:
            vectors = as_lists(
                _unit_vectors(
                    documents, term_loadings.sort_by("term_index"), dimensions
                )
            )
            return (
                documents.select(passthrough_schema.names)
                .append_column("vector", vectors)
                .cast(arrow_schema)
            )

        left, right = (
            df.repartition(n_blocks, "_block").groupBy("_block")
            for df in (blocked_df, loadings_df)
        )
        return staged(left.cogroup(right).applyInArrow(project_block, schema))

    def top_terms(
        self, centroids_df: DataFrame, k: int = 10, positive_only: bool = False
    ) -> DataFrame:
        """Equivalent to `LsaModel.top_terms`. Collects the fitted centroids and sends them to each term partition."""
        centroids = centroids_df.select("cluster", "centre").toArrow().combine_chunks()

        def select_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in (batch.sort_by("term") for batch in batches if len(batch)):
                for centroid_chunk in (
                    centroids[row_slice]
                    for row_slice in row_slices(len(centroids), len(batch))
                ):
                    weights = (
                        lists_to_matrix(centroid_chunk["centre"])
                        @ lists_to_matrix(batch["loadings"]).T
                    )
                    top_indices = np.argsort(-weights.round(9), axis=1, kind="stable")[
                        :, :k
                    ]
                    columns = {
                        "cluster": centroid_chunk["cluster"]
                        .to_numpy()
                        .repeat(top_indices.shape[1])
                    }
                    columns |= {"term": batch["term"].take(top_indices.ravel())}
                    yield pa.record_batch(
                        columns
                        | {
                            "weight": np.take_along_axis(
                                weights, top_indices, axis=1
                            ).ravel()
                        }
                    )

        candidates_df = (
            self._terms()
            .select("term", "loadings")
            .mapInArrow(select_candidates, "cluster int, term string, weight double")
        )
        ranked_df = top_k_per_group(
            candidates_df, "cluster", [F.round("weight", 9).desc(), "term"], k
        )
        return ranked_df.where(
            f"weight > {NORM_EPSILON} OR NOT {positive_only}"
        ).select("cluster", "rank", "term", "weight")

    def _terms(self) -> DataFrame:
        return self.tfidf.table.withColumn(
            "loadings", F.slice("loadings", 1, self.dimensions)
        )


def _unit_vectors(
    documents: pa.Table, term_loadings: pa.Table, dimensions: int
) -> np.ndarray:
    """Project sparse `documents` to unit vectors. `term_loadings` must be sorted by `term_index`."""
    if not len(term_loadings):
        return np.zeros((len(documents), dimensions))
    row_indices, term_indices, weights = Sparse.of(
        *(documents[name].combine_chunks() for name in ("term_indices", "weights"))
    )
    positions = np.searchsorted(term_loadings["term_index"].to_numpy(), term_indices)
    components = lists_to_matrix(term_loadings["loadings"]).T.copy()
    # Sum each row in term order so that identical texts produce bit-identical vectors.
    projections = np.column_stack(
        [
            np.bincount(row_indices, weights * component[positions], len(documents))
            for component in components
        ]
    )
    norms = np.sqrt(np.square(projections).cumsum(axis=1)[:, -1:])
    return (projections / np.where(norms < NORM_EPSILON, np.inf, norms)).round(12) + 0.0


def _with_norm(rows: DataFrame, vector: str) -> DataFrame:
    """Add the L2 norm as `length`. Uses a generator because a projection would be re-evaluated for each element."""
    return rows.selectExpr(
        "*",
        f"explode(array(sqrt(aggregate({vector}, 0D, (sum, x) -> sum + x * x)))) AS length",
    )
