"""Model selection and hyperparameter tuning for clustering."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from itinera.functions.literals import create_single_row_df, create_small_df
from itinera.jobs.themes import METHODS, SCORES, ClusteringMethod
from itinera.operators.joins import union_all
from itinera.operators.sampling import SEED
from itinera.operators.text.lsa import Embedding, Features, fit_embedding
from itinera.operators.text.tfidf import DOC_FREQ_BOUNDS
from itinera.operators.vectors import profiles
from itinera.operators.vectors.bisecting import fit_bisection
from itinera.operators.vectors.dbscan import MIN_NEIGHBOURS, DensityForest, dbscan
from itinera.operators.vectors.kmeans import CLUSTERS, fit_kmeans, fit_kmeans_range
from itinera.operators.vectors.neighbours import distance_curve
from itinera.operators.vectors.points import Points
from itinera.operators.vectors.scores import SCORES_SCHEMA, score_clustering
from itinera.operators.vectors.selection import bend, dense_limit, score_models
from itinera.session import run_concurrently
from itinera.sources.scratch import staged
from itinera.sources.warehouse import Warehouse

SWEEP_ITERATIONS = 100

# Default search grid: named document frequency bounds (as fractions of the corpus) and embedding dimensions.
FREQUENCY_BOUNDS = {"standard": DOC_FREQ_BOUNDS, "wide": (0.001, 0.9), "none": (0, 1)}
VECTOR_WIDTHS = (25, 50, 100)


def sweep_cluster_counts(
    documents_df: DataFrame,
    method: str = "kmeans",
    seed: int = SEED,
    features: Features = Features(),
) -> DataFrame:
    """Fit and score a `kmeans` or `bisecting` model for each candidate cluster count; see `score_models`."""
    points, candidate_ks = _points_and_candidates(
        fit_embedding(documents_df, features, seed)
    )
    if method == "kmeans":
        models = fit_kmeans_range(points, candidate_ks, seed, SWEEP_ITERATIONS)
    elif method == "bisecting":
        bisection = fit_bisection(points, max(candidate_ks, default=1), seed)
        models = [bisection.cut(k) for k in candidate_ks]
    else:
        raise ValueError(f"There is no sweep for {method!r}")
    if [model.k for model in models] != candidate_ks:
        raise RuntimeError("A fit ended with fewer clusters than it was asked for")
    return score_models(points, models, seed)


def sweep_theme_settings(
    documents_df: DataFrame,
    warehouse: Warehouse,
    bounds: Mapping[str, tuple[float, float]] = FREQUENCY_BOUNDS,
    widths: Sequence[int] = VECTOR_WIDTHS,
    k: int = CLUSTERS,
    seed: int = SEED,
) -> DataFrame:
    """Run a grid search over `bounds` and `widths`, fitting and scoring `k` themes for each combination.

    Each row also reports the number of `terms`, the number of `empty_documents` (those with no terms), and the
    explained variance ratio at that width. Scores are null unless there are 2 to n - 1 `clusters`. Commits
    `assignments_<bounds>_<width>`. One decomposition is reused for all widths with the same bounds.
    """
    spark = warehouse.spark
    stats_schema = (
        "terms bigint, empty_documents bigint, explained_variance double, clusters int"
    )

    def run_trial(
        bounds_name: str, width: int, embedding: Embedding, empty_count: int
    ) -> DataFrame:
        points = embedding.points()
        model = fit_kmeans(points, k, seed)
        txn.replace(
            f"assignments_{bounds_name}_{width}",
            model.assign(points.rows).select("doc_id", "cluster", "distance"),
        )
        explained_variance = embedding.explained_variance.selectExpr(
            "max_by(cumulative_ratio, component)"
        ).first()[0]
        can_score = 2 <= model.k < points.weight
        scores = (
            score_models(points, [model], seed).select(*SCORES).first()
            if can_score
            else [None] * len(SCORES)
        )
        result_row = (
            bounds_name,
            width,
            embedding.shape.n_terms,
            empty_count,
            explained_variance,
            model.k,
            *scores,
        )
        return create_single_row_df(
            spark,
            result_row,
            f"bounds string, width int, {stats_schema}, {SCORES_SCHEMA}",
        )

    def sweep_widths(bounds_name: str) -> DataFrame:
        full_embedding = fit_embedding(
            documents_df, Features(max(widths), bounds[bounds_name]), seed
        )
        empty_count = full_embedding.weighted.where("size(weights) = 0").count()
        return union_all(
            run_concurrently(
                spark,
                [
                    partial(
                        run_trial,
                        bounds_name,
                        n,
                        full_embedding.narrowed(n),
                        empty_count,
                    )
                    for n in widths
                ],
            )
        )

    with warehouse.change() as txn:
        return union_all(
            run_concurrently(
                spark, [partial(sweep_widths, bounds_name) for bounds_name in bounds]
            )
        )


def recommend_settings(
    documents_df: DataFrame, seed: int = SEED, features: Features = Features()
) -> DataFrame:
    """Return one row of recommended hyperparameters, replacing manual inspection of the inertia and distance curves.

    `k` and its `inertia` are at the elbow of the k-means inertia curve, the point furthest below its chord. `radius`
    splits the full nearest-neighbour distance curve into a dense and a sparse class (see `dense_limit`), and
    `share_within_radius` is the fraction of documents with a neighbour within that radius.
    """
    return recommend_for_points(
        *_points_and_candidates(fit_embedding(documents_df, features, seed)), seed
    )


def recommend_for_points(
    points: Points, candidate_ks: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Recommend hyperparameters for arbitrary vectors and candidate cluster counts; see `recommend_settings`."""
    spark = points.rows.sparkSession

    def find_elbow() -> tuple:
        models = fit_kmeans_range(points, candidate_ks, seed, SWEEP_ITERATIONS)
        inertia_curve = {
            "k": candidate_ks,
            "inertia": [model.inertia for model in models],
        }
        return (
            bend(create_small_df(spark, inertia_curve), "k", "inertia")
            if candidate_ks
            else (None, None)
        )

    def find_radius() -> tuple:
        threshold = dense_limit(distance_curve(points))
        return (
            (threshold[0], threshold[1] / points.weight) if threshold else (None, None)
        )

    elbow_result, radius_result = run_concurrently(spark, [find_elbow, find_radius])
    schema = "k int, inertia double, radius double, share_within_radius double"
    return create_single_row_df(spark, (*elbow_result, *radius_result), schema)


def sweep_radii(
    points: Points,
    radii: Sequence[float],
    min_neighbours: int = MIN_NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Run DBSCAN at each radius, reusing one neighbour search, and score each clustering with noise excluded.

    Returns one row per `step` (1-based) with counts of clusters and of core, border and noise points. A small radius
    scores well by excluding most points, so read the scores alongside `noise_points`. Scores are null with fewer than
    two clusters.
    """
    forest = DensityForest.grow(points, radii, min_neighbours)
    kinds = ("core", "border", "noise")
    counts_schema = ", ".join(f"{kind}_points bigint" for kind in kinds)
    schema = (
        f"step int, radius double, clusters bigint, {counts_schema}, {SCORES_SCHEMA}"
    )

    def run_trial(step: int, radius: float) -> DataFrame:
        assignments_df = staged(forest.cut(radius))
        counts_df = assignments_df.selectExpr(
            "coalesce(max(cluster) + 1, 0)",
            *(f"count_if(kind = '{kind}')" for kind in kinds),
        )
        result_row = (
            step,
            radius,
            *counts_df.first(),
            *score_clustering(assignments_df, seed, include_noise=False),
        )
        return create_single_row_df(
            assignments_df.sparkSession, result_row, schema
        ).drop("inertia")

    trials = [partial(run_trial, step, radius) for step, radius in enumerate(radii, 1)]
    return union_all(run_concurrently(points.rows.sparkSession, trials))


def compare_methods(
    points: Points, warehouse: Warehouse, seed: int = SEED
) -> DataFrame:
    """Fit and score all four methods on the same points and commit `<method>_assignments`. Noise counts as a cluster."""
    with warehouse.change() as txn:

        def evaluate_centre_based(name: str, method: ClusteringMethod) -> DataFrame:
            model = method.fit(points, method.k, seed)
            txn.replace(
                f"{name}_assignments",
                model.assign(points.rows).select("doc_id", "cluster"),
            )
            summary_exprs = (
                f"'{name}' AS method",
                f"{points.weight}L AS points",
                "bigint(k) AS clusters",
                "0L AS noise_points",
            )
            return score_models(points, [model], seed).selectExpr(
                *summary_exprs, *SCORES
            )

        def evaluate_dbscan() -> DataFrame:
            txn.replace(
                "dbscan_assignments",
                dbscan(points).select("doc_id", "cluster", "vector"),
            )
            assignments_df = txn.read("dbscan_assignments")
            summary = (
                "dbscan",
                points.weight,
                *profiles.noise_summary(profiles.sizes(assignments_df)).first(),
            )
            schema = f"method string, points bigint, clusters bigint, noise_points bigint, {SCORES_SCHEMA}"
            return create_single_row_df(
                warehouse.spark,
                (*summary, *score_clustering(assignments_df, seed)),
                schema,
            )

        fit_tasks = [
            partial(evaluate_centre_based, name, method)
            for name, method in METHODS.items()
        ]
        return union_all(
            run_concurrently(warehouse.spark, [*fit_tasks, evaluate_dbscan])
        )


def _points_and_candidates(embedding: Embedding) -> tuple[Points, list[int]]:
    """Return the embedded documents and candidate cluster counts, where 2 <= k < number of distinct vectors."""
    points, (_, min_k, max_k) = embedding.points(), embedding.shape.cluster_counts()
    return points, (
        list(range(max(min_k, 2), min(max_k + 1, points.count))) if max_k else []
    )
