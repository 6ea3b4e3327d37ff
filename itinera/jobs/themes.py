"""Cluster documents into themes: TF-IDF, LSA embedding, one of four clustering methods, then scoring and profiling."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.functions.literals import (
    arrow_schema,
    create_single_row_df,
    create_small_df,
)
from itinera.operators.joins import lookup
from itinera.operators.sampling import SEED
from itinera.operators.text.lsa import (
    Embedding,
    Features,
    LsaModel,
    fit_embedding,
    load_model,
)
from itinera.operators.text.term_tables import LsaTable
from itinera.operators.travel.tables import TravelTables
from itinera.operators.vectors import bisecting, kmeans, profiles, ward
from itinera.operators.vectors.centres import cluster_centres, assign_nearest_centre
from itinera.operators.vectors.clustering import Clustering
from itinera.operators.vectors.dbscan import MIN_NEIGHBOURS, RADIUS, dbscan
from itinera.operators.vectors.neighbours import distance_curve
from itinera.operators.vectors.points import Points
from itinera.operators.vectors.scores import SCORES_SCHEMA, score_clustering
from itinera.operators.vectors.selection import score_models
from itinera.session import run_concurrently
from itinera.sources.scratch import staged
from itinera.sources.warehouse import Transaction, Warehouse

SCORES = ("inertia", "silhouette", "calinski_harabasz", "davies_bouldin")
_TREE_SCHEMA = "level int, cluster int, parent int, path array<int>, cluster_size bigint, centre array<double>"

# Maps each table name to a function that builds its DataFrame.
_Outputs = dict[str, Callable[[], DataFrame]]


@dataclass(frozen=True)
class ClusteringMethod:
    """A method that requires a cluster count: its default `k`, and a fit function taking (points, k, seed)."""

    k: int
    fit: Callable[[Points, int, int], Clustering]


METHODS = {
    "kmeans": ClusteringMethod(kmeans.CLUSTERS, kmeans.fit_kmeans),
    "bisecting": ClusteringMethod(
        bisecting.CLUSTERS,
        lambda points, k, seed: bisecting.fit_bisection(points, k, seed).cut(k),
    ),
    "ward": ClusteringMethod(ward.CLUSTERS, ward.fit_approximate_ward),
}


def find_themes(
    documents_df: DataFrame,
    warehouse: Warehouse,
    method: str = "kmeans",
    k: int | None = None,
    seed: int = SEED,
    features: Features = Features(),
) -> DataFrame:
    """Cluster all (doc_id, text) rows into `k` themes and add vector, cluster, cluster_size and top_terms.

    Commits `lsa_model`, `explained_variance`, `assignments`, `themes` (size, inertia, centre and top terms),
    `first_phrases`, `sample_phrases` and `scores`.
    """
    with warehouse.change() as txn:
        _write_themes(
            fit_embedding(documents_df, features, seed), txn, METHODS[method], k, seed
        )
    themes_df = txn.read("themes").select("cluster", "cluster_size", "top_terms")
    return lookup(txn.read("assignments"), themes_df, "cluster", spread="doc_id")


def find_dense_themes(
    documents_df: DataFrame,
    warehouse: Warehouse,
    radius: float = RADIUS,
    min_neighbours: int = MIN_NEIGHBOURS,
    seed: int = SEED,
    curve_recall: float | None = None,
    features: Features = Features(),
) -> DataFrame:
    """Cluster near-duplicate texts with DBSCAN and return all rows with vector, cluster, kind and cluster_size.

    Commits `lsa_model`, `explained_variance`, `distance_curve`, `assignments`, `themes` (sizes), `noise_summary`,
    `first_phrases`, `sample_phrases` and `scores`, which treat noise as an extra cluster. The distance curve is the
    only step that can take quadratic time; `curve_recall` approximates it while keeping the clusters exact.
    """
    embedding = fit_embedding(documents_df, features, seed)
    points = embedding.points()
    with warehouse.change() as txn:
        search_builders = {
            "assignments": lambda: dbscan(points, radius, min_neighbours),
            "distance_curve": lambda: distance_curve(points, recall=curve_recall),
        }
        _write_tables(txn, search_builders | _model_tables(embedding))
        assignments_df = txn.read("assignments")
        summary_builders = {
            "themes": lambda: profiles.sizes(assignments_df),
            "noise_summary": lambda: profiles.noise_summary(
                profiles.sizes(assignments_df)
            ),
            "scores": lambda: create_single_row_df(
                txn.spark, score_clustering(assignments_df, seed), SCORES_SCHEMA
            ),
        }
        _write_tables(txn, summary_builders | _phrase_tables(assignments_df, seed))
    return lookup(assignments_df, txn.read("themes"), "cluster", spread="doc_id")


def find_theme_tree(
    documents_df: DataFrame,
    warehouse: Warehouse,
    k: int | None = None,
    seed: int = SEED,
    features: Features = Features(),
) -> DataFrame:
    """Cluster all (doc_id, text) rows into `k` themes with exact Ward linkage and build the hierarchy above them.

    Returns the `find_themes` columns plus `path`, a document's cluster at each cut of 1, 2, ... `k` clusters; with too
    few distinct vectors, the finest cut is repeated. Commits the same tables plus `theme_tree`, which lists every
    cluster at each `level` (1-based) with its `parent` one level up, its size, centre and top terms.
    """
    embedding = fit_embedding(documents_df, features, seed)
    depth = k or ward.CLUSTERS
    with warehouse.change() as txn:
        txn.replace("assignments", ward.ward(embedding.points(), depth))
        assignments_df = txn.read("assignments")
        tree_df = staged(
            _with_top_terms(
                _build_theme_tree(cluster_centres(assignments_df), depth),
                embedding.model,
            )
        )
        summary_builders = {
            "theme_tree": lambda: tree_df.drop("path"),
            "themes": lambda: tree_df.where(F.col("level") == depth).drop("level"),
            "scores": lambda: create_single_row_df(
                txn.spark, score_clustering(assignments_df, seed), SCORES_SCHEMA
            ),
        }
        _write_tables(
            txn,
            summary_builders
            | _model_tables(embedding)
            | _phrase_tables(assignments_df, seed),
        )
    themes_df = txn.read("themes").select(
        "cluster", "path", "cluster_size", "top_terms"
    )
    return lookup(assignments_df, themes_df, "cluster", spread="doc_id")


def assign_to_stored_themes(documents_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Assign new (doc_id, text) rows to the nearest theme stored by `find_themes`, without refitting.

    Adds `vector`, `cluster`, the `distance` to the cluster centre, and the cluster's `top_terms`.
    """
    snapshot = warehouse.snapshot()
    themes_df = snapshot.read("themes")
    assignments_df = assign_nearest_centre(
        load_model(snapshot.read("lsa_model")).embed(documents_df), themes_df
    )
    return lookup(
        assignments_df,
        themes_df.select("cluster", "top_terms"),
        "cluster",
        spread="doc_id",
    )


def price_urgency_themes(
    tables: TravelTables, corpus_df: DataFrame, warehouse: Warehouse, seed: int = SEED
) -> DataFrame:
    """Run k-means on the trips that have a (row_id, text) row in `corpus_df`, and sum the payments per theme.

    Commits the `find_themes` tables plus `theme_spend`. Returns (id_processo, text, paid, cluster, cluster_paid).
    """
    trip_spend_df = (
        tables["pagamento"]
        .groupBy(F.col("viagem_id").alias("id"))
        .agg(F.sum("valor").alias("paid"))
    )
    trips_df = (
        tables["viagem"]
        .select("id", "id_processo", "row_id")
        .join(trip_spend_df, "id", "left")
        .join(corpus_df, "row_id")
    )
    documents_df = staged(
        trips_df.selectExpr(
            "row_id AS doc_id", "id_processo", "text", "coalesce(paid, 0) AS paid"
        )
    )
    with warehouse.change() as txn:
        _write_themes(
            fit_embedding(documents_df, seed=seed), txn, METHODS["kmeans"], None, seed
        )
        assignments_df = txn.read("assignments")
        themes_df = txn.read("themes")
        theme_spend_df = assignments_df.groupBy("cluster").agg(
            F.sum("paid").alias("cluster_paid")
        )
        txn.replace(
            "theme_spend",
            themes_df.select("cluster", "cluster_size", "top_terms").join(
                theme_spend_df, "cluster"
            ),
        )
    return lookup(
        assignments_df, txn.read("theme_spend"), "cluster", spread="doc_id"
    ).selectExpr(
        "id_processo",
        "text",
        "double(paid) AS paid",
        "cluster",
        "double(cluster_paid) AS cluster_paid",
    )


def _write_themes(
    embedding: Embedding,
    txn: Transaction,
    method: ClusteringMethod,
    k: int | None,
    seed: int,
) -> None:
    points = embedding.points()
    model = method.fit(points, k or method.k, seed)

    def write_assignments_and_phrases() -> None:
        txn.replace("assignments", model.assign(points.rows))
        _write_tables(txn, _phrase_tables(txn.read("assignments"), seed))

    summary_builders = {
        "themes": lambda: _with_top_terms(model.centres(txn.spark), embedding.model),
        "scores": lambda: score_models(points, [model], seed).select(*SCORES),
        **_model_tables(embedding),
    }
    run_concurrently(
        txn.spark,
        [write_assignments_and_phrases, lambda: _write_tables(txn, summary_builders)],
    )


def _with_top_terms(centres_df: DataFrame, model: LsaModel | LsaTable) -> DataFrame:
    """Add the highest-weighted terms of each `centre` as a space-separated string. Expects a model-sized input."""
    indexed_df = centres_df.withColumn(
        "place", F.monotonically_increasing_id().cast("int")
    )
    grouped_terms = model.top_terms(
        indexed_df.selectExpr("place AS cluster", "centre")
    ).groupBy(F.col("cluster").alias("place"))
    top_terms_df = grouped_terms.agg(
        F.expr(
            "array_join(sort_array(collect_list(struct(rank, term))).term, ' ') AS top_terms"
        )
    )
    return (
        indexed_df.join(top_terms_df, "place", "left")
        .drop("place")
        .fillna({"top_terms": ""})
    )


def _build_theme_tree(centres_df: DataFrame, depth: int) -> DataFrame:
    """Build the cluster hierarchy above at most `depth` themes. Their means and sizes determine all further merges."""
    themes = sorted(centres_df.select("cluster", "cluster_size", "centre").collect())
    nodes = []
    if themes:
        _, sizes, means = map(np.array, zip(*themes))
        cuts = ward.broader_cuts(means, sizes)
        paths = cuts[np.minimum(np.arange(depth), len(cuts) - 1)].T
        for level in range(1, depth + 1):
            for cluster in range(min(level, len(themes))):
                member_mask = paths[:, level - 1] == cluster
                path = paths[member_mask.argmax(), :level].tolist()
                centre = np.average(
                    means[member_mask], axis=0, weights=sizes[member_mask]
                ).tolist()
                nodes.append(
                    (
                        level,
                        cluster,
                        path[-2] if level > 1 else None,
                        path,
                        sizes[member_mask].sum(),
                        centre,
                    )
                )
    schema = arrow_schema(_TREE_SCHEMA)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, node)) for node in nodes], schema
    )
    return create_small_df(
        centres_df.sparkSession, dict(zip(schema.names, arrow_table.columns))
    )


def _model_tables(embedding: Embedding) -> _Outputs:
    return {
        "lsa_model": lambda: embedding.model.to_table(embedding.documents.sparkSession),
        "explained_variance": lambda: embedding.explained_variance,
    }


def _phrase_tables(assignments_df: DataFrame, seed: int) -> _Outputs:
    deduplicated_df = staged(profiles.without_repeats(assignments_df))
    return {
        "first_phrases": lambda: profiles.first_phrases(deduplicated_df),
        "sample_phrases": lambda: profiles.sample_phrases(deduplicated_df, seed=seed),
    }


def _write_tables(
    txn: Transaction, builders: Mapping[str, Callable[[], DataFrame]]
) -> None:
    run_concurrently(
        txn.spark,
        [lambda name=name: txn.replace(name, builders[name]()) for name in builders],
    )
