"""Clustering quality metrics. Centres stay in a DataFrame and are joined, so any number of clusters is supported."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.functions.literals import create_single_row_df
from itinera.operators.blocks import Block, Columns
from itinera.operators.joins import lookup
from itinera.operators.sampling import SEED
from itinera.operators.sizing import with_size_stats
from itinera.operators.vectors.centres import cluster_centres
from itinera.operators.vectors.dbscan import NOISE
from itinera.operators.vectors.distances import DistanceIndex
from itinera.operators.vectors.points import Points
from itinera.operators.vectors.silhouette import estimate_silhouette
from itinera.operators.vectors.tiles import compare_all_pairs
from itinera.session import run_concurrently
from itinera.sources.scratch import checkpointed

# Two means that are closer than this, relative to their magnitude, differ only by rounding error.
COINCIDENT_TOLERANCE = 1e-13

SCORES_SCHEMA = (
    "inertia double, silhouette double, calinski_harabasz double, davies_bouldin double"
)


def calinski_harabasz_score(
    num_points: float, num_clusters: int, within_sum: float, between_sum: float
) -> float | None:
    """Return the ratio of between- to within-cluster variance, or None unless 2 <= `num_clusters` < `num_points`."""
    if not 2 <= num_clusters < num_points:
        return None
    return (
        float(
            between_sum
            * (num_points - num_clusters)
            / (within_sum * (num_clusters - 1))
        )
        if within_sum
        else 1.0
    )


def worst_ratios(
    ruler: DistanceIndex,
    target_scatters: np.ndarray,
    centres: np.ndarray,
    centre_scatters: np.ndarray,
) -> np.ndarray:
    """Return each centre's maximum ratio of summed scatter to distance over the targets; coincident means give 0."""
    distances = ruler.distances(centres)
    distances[
        distances
        <= COINCIDENT_TOLERANCE
        * (np.abs(centres).max(axis=1) + centre_scatters)[:, None]
    ] = np.inf
    return (np.add.outer(centre_scatters, target_scatters) / distances).max(axis=1)


class ClusterDispersion:
    """Dispersion metrics for rows with `doc_id`, `vector` and an integer `cluster`. Noise counts as a cluster.

    `clusters` has, per `cluster`, its number of `points`, `centre`, `inertia`, and `scatter` (the mean distance to the
    centre). `totals` has the numbers of `points` and `clusters`, and the total `inertia`.
    """

    def __init__(self, rows: DataFrame):
        centres = with_size_stats(cluster_centres(rows))
        squared_distance_sql = "aggregate(zip_with(vector, centre, (x, c) -> (x - c) * (x - c)), 0D, (total, x) -> total + x)"
        squared_distances = lookup(
            rows, centres, "cluster", spread="doc_id"
        ).selectExpr("cluster", f"{squared_distance_sql} AS square")
        cluster_stats = squared_distances.groupBy("cluster").agg(
            F.expr("sum(square) AS inertia"), F.expr("avg(sqrt(square)) AS scatter")
        )
        self.clusters = checkpointed(
            centres.withColumnRenamed("cluster_size", "points").join(
                cluster_stats, "cluster"
            )
        )
        self.totals = self.clusters.selectExpr(
            "coalesce(sum(points), 0) AS points",
            "count(*) AS clusters",
            "coalesce(sum(inertia), 0D) AS inertia",
        ).first()

    def inertia(self) -> DataFrame:
        """Return the within-cluster sums of squared distances as (cluster, points, inertia, total_inertia)."""
        return self.clusters.select(
            "cluster",
            "points",
            "inertia",
            F.lit(self.totals.inertia).alias("total_inertia"),
        )

    def calinski_harabasz(self) -> DataFrame:
        """Return a single row of (points, clusters, within_sum, between_sum, score). Higher is better."""
        coordinates = self.clusters.selectExpr(
            "points", "posexplode(centre) AS (axis, x)"
        )
        global_mean = coordinates.groupBy("axis").agg(
            F.expr("sum(points * x) / sum(points) AS mean")
        )
        between_sum = (
            coordinates.join(global_mean, "axis")
            .selectExpr("sum(points * pow(x - mean, 2))")
            .first()[0]
            or 0.0
        )
        metrics = (
            *self.totals,
            between_sum,
            calinski_harabasz_score(*self.totals, between_sum),
        )
        schema = "points bigint, clusters bigint, within_sum double, between_sum double, score double"
        return create_single_row_df(self.clusters.sparkSession, metrics, schema)

    def davies_bouldin(self) -> DataFrame:
        """Compare each cluster to its most similar one as (cluster, scatter, worst_ratio, score). Lower is better."""
        num_clusters = self.totals.clusters
        if num_clusters < 2:
            null_columns = "double(NULL) AS worst_ratio", "double(NULL) AS score"
            return self.clusters.selectExpr("cluster", "scatter", *null_columns)
        centres = self.clusters.selectExpr(
            "cluster AS id", "centre AS vector", "scatter"
        )
        schema = "cluster int, scatter double, ratio double"
        ratios = compare_all_pairs(
            centres, centres, num_clusters, num_clusters, _max_ratio_in_tile, schema
        )
        max_ratios = checkpointed(
            ratios.groupBy("cluster", "scatter").agg(
                F.max("ratio").alias("worst_ratio")
            )
        )
        return max_ratios.withColumn(
            "score", F.lit(max_ratios.selectExpr("avg(worst_ratio)").first()[0])
        )


def score_clustering(
    rows: DataFrame, seed: int = SEED, include_noise: bool = True
) -> tuple[float | None, ...]:
    """Return inertia, estimated silhouette, Calinski-Harabasz and Davies-Bouldin scores in `SCORES_SCHEMA` order.

    Noise counts as an additional cluster if `include_noise` is true and is filtered out otherwise.
    """
    rows = rows if include_noise else rows.where(F.col("cluster") != NOISE)

    def compute_dispersion_scores() -> tuple[float, float | None, float | None]:
        dispersion = ClusterDispersion(rows)
        score_dfs = run_concurrently(
            rows.sparkSession, [dispersion.calinski_harabasz, dispersion.davies_bouldin]
        )
        return dispersion.totals.inertia, *(
            df.select(F.max("score")).first()[0] for df in score_dfs
        )

    scorers = [
        compute_dispersion_scores,
        lambda: estimate_silhouette(Points.of(rows, "cluster"), seed=seed),
    ]
    (inertia, *ratios), silhouette = run_concurrently(rows.sparkSession, scorers)
    return inertia, silhouette, *ratios


def _max_ratio_in_tile(
    visitors: Block, members: Block, ruler: DistanceIndex
) -> Columns:
    ratios = worst_ratios(ruler, members.scatter, visitors.vector, visitors.scatter)
    return {"cluster": visitors.id, "scatter": visitors.scatter, "ratio": ratios}
