"""Compute cluster centres from labelled vectors and assign new vectors to the nearest centre."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.operators.blocks import Block, Columns, batch_to_block, lists_to_matrix
from itinera.operators.vectors.distances import DistanceIndex, paired_distances
from itinera.operators.vectors.tiles import compare_all_pairs

# Maximum number of centres (a few megabytes) to send to every task. Larger sets are compared in tiles.
MAX_SHARED_CENTRES = 8192


def cluster_centres(rows: DataFrame) -> DataFrame:
    """Return (cluster, cluster_size, centre) with each cluster's mean `vector`, which is exact for identical vectors."""
    # Spark inserts an empty-array filter before a plain `posexplode`, which would evaluate `vector` twice.
    return (
        rows.selectExpr("cluster", "posexplode_outer(vector) AS (axis, x)")
        .groupBy("cluster", "axis")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("IF(min(x) = max(x), min(x), avg(x)) AS x"),
        )
        .groupBy("cluster")
        .agg(
            F.expr("max(size) AS cluster_size"),
            F.expr("sort_array(collect_list(struct(axis, x))).x AS centre"),
        )
    )


def assign_nearest_centre(rows: DataFrame, centres_df: DataFrame) -> DataFrame:
    """Add the `cluster` of the nearest centre and the `distance` to it, breaking ties by lowest cluster id.

    `rows` must have `doc_id` and `vector` columns. The result is empty if there are no centres.
    """
    targets_df = centres_df.selectExpr("cluster AS id", "centre AS vector")
    collected_centres = targets_df.limit(MAX_SHARED_CENTRES + 1).toArrow()
    if not len(collected_centres):
        return rows.limit(0).selectExpr(
            "*", "int(NULL) AS cluster", "double(NULL) AS distance"
        )
    if len(collected_centres) > MAX_SHARED_CENTRES:
        queries_df = rows.selectExpr("doc_id AS id", "vector")
        schema = "doc_id bigint, distance double, cluster int"
        candidates_df = compare_all_pairs(
            queries_df,
            targets_df,
            queries_df.count(),
            targets_df.count(),
            _nearest_in_tile,
            schema,
        )
        nearest_df = candidates_df.groupBy("doc_id").agg(
            F.expr("min(struct(distance, cluster)) AS _nearest")
        )
        return rows.join(nearest_df, "doc_id").select(
            *rows.columns, "_nearest.cluster", "_nearest.distance"
        )

    centre_block = batch_to_block(collected_centres.sort_by("id"))
    centre_index = DistanceIndex(centre_block.vector)

    @F.arrow_udf("struct<cluster: int, distance: double>")
    def find_nearest_centre(column: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            _nearest(lists_to_matrix(column), centre_block.id, centre_index),
            ["cluster", "distance"],
        )

    return rows.withColumn("_nearest", find_nearest_centre("vector")).select(
        *rows.columns, "_nearest.*"
    )


def _nearest(
    vectors: np.ndarray, cluster_ids: np.ndarray, ruler: DistanceIndex
) -> tuple[np.ndarray, np.ndarray]:
    nearest_indices = ruler.nearest(vectors)
    return cluster_ids[nearest_indices].astype(np.int32), paired_distances(
        vectors, ruler.targets[nearest_indices]
    )


def _nearest_in_tile(visitors: Block, members: Block, ruler: DistanceIndex) -> Columns:
    cluster_ids, distances = _nearest(visitors.vector, members.id, ruler)
    return {"doc_id": visitors.id, "distance": distances, "cluster": cluster_ids}
