"""Nearest-neighbour and clustering queries on stored vectors, and end-to-end theme clustering of the text corpus."""

from pyspark.sql import DataFrame, SparkSession

from itinera.functions.literals import long_array, word_array
from itinera.jobs import themes, tuning
from itinera.jobs.mining import urgent_corpus
from itinera.layouts import PAYMENT, TRIP
from itinera.operators.travel.tables import DraftTables
from itinera.operators.vectors import bisecting, dbscan, neighbours, profiles, ward
from itinera.operators.vectors.clustering import Clustering
from itinera.operators.vectors.kmeans import fit_kmeans
from itinera.operators.vectors.points import Points, filter_valid_vectors
from itinera.operators.vectors.ward_graph import ward_merges
from itinera.plans.features import read_documents, read_new_phrases
from itinera.plans.text import read_lexicon
from itinera.sources.folder import read_extracts, read_table
from itinera.sources.scratch import staged
from itinera.sources.warehouse import Warehouse

_THEME_OUTPUT_COLUMNS = ("doc_id", "vector", "cluster", "cluster_size", "top_terms")


def read_points(spark: SparkSession, folder: str) -> Points:
    """Read the vector table as points, keeping only vectors with 50 finite values."""
    return Points.of(
        filter_valid_vectors(read_table(spark, folder, "phrase_vectors")).select(
            "doc_id", "vector"
        )
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact 99 nearest neighbours of each vector."""
    return neighbours.nearest_neighbours(read_points(spark, folder))


def approx_nearest_neighbours(
    spark: SparkSession, folder: str, recall: float = 0.93
) -> DataFrame:
    """Find 99 approximate nearest neighbours of each vector, for datasets too large for exact search."""
    return neighbours.nearest_neighbours(read_points(spark, folder), recall=recall)


def k_distance_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted distances to the nearest other vector, used to choose the DBSCAN radius."""
    return neighbours.distance_curve(read_points(spark, folder))


def core_points(spark: SparkSession, folder: str) -> DataFrame:
    """Count each vector's neighbours within the DBSCAN radius and flag the core points."""
    return dbscan.core_points(read_points(spark, folder)).drop("vector")


def kmeans_vectors(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Assign vectors to 52 k-means clusters, with their distances to the cluster mean, and save the centres."""
    points = read_points(spark, folder)
    return (
        _save_model(fit_kmeans(points), spark, target)
        .assign(points.rows)
        .drop("vector")
    )


def bisecting_kmeans_vectors(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Assign vectors to 42 bisecting k-means clusters, with their split paths, and save the centres."""
    points = read_points(spark, folder)
    k = bisecting.CLUSTERS
    bisection = bisecting.fit_bisection(points, k)
    split_path_sql = f"{word_array(bisection.paths(k))}[cluster] AS split_path"
    return (
        _save_model(bisection.cut(k), spark, target)
        .assign(points.rows)
        .selectExpr("doc_id", "cluster", split_path_sql)
    )


def dbscan_vectors(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Run DBSCAN, labelling vectors as core, border or noise. Save the assignments and the cluster and noise counts."""
    with Warehouse(spark, target).change() as transaction:
        transaction.replace(
            "assignments", dbscan.dbscan(read_points(spark, folder)).drop("vector")
        )
        transaction.replace(
            "noise_summary",
            profiles.noise_summary(profiles.sizes(transaction.read("assignments"))),
        )
    return transaction.read("assignments")


def ward_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Assign vectors to 57 clusters using exact Ward linkage."""
    return profiles.with_sizes(
        staged(ward.ward(read_points(spark, folder)).drop("vector"))
    )


def ward_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact Ward dendrogram, with the cost and size of every merge. It can be cut at any level."""
    return ward_merges(read_points(spark, folder))


def approx_ward(spark: SparkSession, folder: str) -> DataFrame:
    """Assign vectors to 57 clusters using approximate Ward linkage, for datasets too large for the exact hierarchy."""
    points = read_points(spark, folder)
    model = ward.fit_approximate_ward(points)
    cluster_size_sql = f"{long_array(model.moments.weight if model.k else [0])}[cluster] AS cluster_size"
    return model.assign(points.rows).selectExpr("doc_id", "cluster", cluster_size_sql)


def compare_clusterings(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Score the four clustering methods on the same vectors and save their assignments."""
    return tuning.compare_methods(read_points(spark, folder), Warehouse(spark, target))


def kmeans_themes(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Cluster the corpus into 52 themes using k-means, and save the profiles and scores."""
    return _themes(spark, folder, target, "kmeans")


def bisecting_themes(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Cluster the corpus into 42 themes using bisecting k-means, and save the profiles and scores."""
    return _themes(spark, folder, target, "bisecting")


def ward_themes(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Cluster the corpus into 57 themes using Ward linkage on a sketch, and save the profiles and scores."""
    return _themes(spark, folder, target, "ward")


def ward_theme_tree(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Cluster the corpus into 57 themes using exact Ward linkage, with each document's path, and save the tree."""
    assignments = themes.find_theme_tree(
        read_documents(spark, folder), Warehouse(spark, target)
    )
    return assignments.select(
        "doc_id", "vector", "path", "cluster", "cluster_size", "top_terms"
    )


def dbscan_themes(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Cluster near-duplicate justifications using DBSCAN, labelling the rest as noise. Save the profiles and scores."""
    assignments = themes.find_dense_themes(
        read_documents(spark, folder), Warehouse(spark, target)
    )
    return assignments.selectExpr(
        "doc_id", "vector", "kind = 'core' AS is_core", "cluster", "cluster_size"
    )


def themes_of_new_phrases(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Assign the phrases in the vector table to the saved corpus themes, fitting the themes first if none exist."""
    warehouse = Warehouse(spark, target)
    if "themes" not in warehouse.snapshot().tables:
        themes.find_themes(read_documents(spark, folder), warehouse)
    assignments = themes.assign_to_stored_themes(
        read_new_phrases(spark, folder), warehouse
    )
    return assignments.select("doc_id", "cluster", "distance", "top_terms")


def urgency_themes_with_spend(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Build urgency themes from the raw extracts, with the spend per trip and per theme."""
    extracts = read_extracts(spark, folder, TRIP, PAYMENT)
    corpus = urgent_corpus(
        extracts[TRIP],
        read_table(spark, folder, "stop_lists"),
        read_lexicon(spark, folder),
    )
    return themes.price_urgency_themes(
        DraftTables(extracts), corpus, Warehouse(spark, target)
    )


def kmeans_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Score k-means for each candidate number of clusters and flag the best."""
    return tuning.sweep_cluster_counts(read_documents(spark, folder), "kmeans")


def bisecting_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Score bisecting k-means for each candidate number of clusters and flag the best."""
    return tuning.sweep_cluster_counts(read_documents(spark, folder), "bisecting")


def theme_settings_sweep(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Score 52 corpus themes on a grid of three frequency thresholds and three vector sizes. Save the assignments."""
    return tuning.sweep_theme_settings(
        read_documents(spark, folder), Warehouse(spark, target)
    )


def dbscan_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return cluster counts, noise counts and scores excluding noise for six DBSCAN radii up to 0.15."""
    return tuning.sweep_radii(
        read_points(spark, folder), [step / 40 for step in range(1, 7)]
    )


def choose_elbow_and_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend the number of clusters and the DBSCAN radius from the corpus's elbow and k-distance curves."""
    return tuning.recommend_settings(read_documents(spark, folder))


def _themes(
    spark: SparkSession, folder: str, target: str | None, method: str
) -> DataFrame:
    return themes.find_themes(
        read_documents(spark, folder), Warehouse(spark, target), method
    ).select(*_THEME_OUTPUT_COLUMNS)


def _save_model(
    model: Clustering, spark: SparkSession, target: str | None
) -> Clustering:
    with Warehouse(spark, target).change() as transaction:
        transaction.replace("centres", model.centres(spark))
    return model
