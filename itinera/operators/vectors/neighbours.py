"""Exact and approximate nearest-neighbour search.

Each distinct vector is queried once; see `itinera.operators.vectors.search`. The approximate search probes only
the cells of a point's nearest pivots.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.operators.blocks import batch_to_block, tree_aggregate
from itinera.operators.ranking import top_k_per_group, with_sequence_number
from itinera.operators.sampling import SEED
from itinera.operators.vectors.cells import Cells, centred, sample_pivots, wide_cells
from itinera.operators.vectors.distances import DistanceIndex
from itinera.operators.vectors.points import VECTOR_FINGERPRINT, Points, collect_sample
from itinera.operators.vectors.search import LISTS, Effort, nearest_lists
from itinera.sources.scratch import checkpointed

DEFAULT_NEIGHBOURS = 99

# Minimum average number of points per cell in the approximate search.
APPROXIMATE_CELL_SIZE = 1024
# Number of points, with and without duplicates, sampled to estimate the recall of the approximate search.
RECALL_SAMPLE_SIZE = 256


def nearest_neighbours(
    points: Points,
    k: int = DEFAULT_NEIGHBOURS,
    recall: float | None = None,
    seed: int = SEED,
    effort: Effort | None = None,
) -> DataFrame:
    """Return (doc_id, rank, neighbour_id, distance) for each row's `k` nearest rows, breaking ties by smaller id.

    A row can be its own neighbour. With a target `recall`, such as 0.95, each point probes only as many cells as are
    needed to reach that recall on a sample; the distances are still exact.
    """
    # Only the first k rows with the same vector can appear in a neighbour list.
    top_k_per_vector = top_k_per_group(
        points.rows.selectExpr("doc_id", "vector", VECTOR_FINGERPRINT),
        "_twins",
        ["doc_id"],
        k,
    )
    candidates = checkpointed(
        top_k_per_vector.selectExpr(
            "doc_id AS id", "vector", "1L AS weight", "rank = 1 AS searches"
        )
    )
    return (
        points.label_rows(
            _neighbour_lists(points, candidates, k, recall, seed, effort),
            label_bytes=16 * k,
        )
        .selectExpr(
            "doc_id",
            "posexplode(arrays_zip(neighbour_ids, distances)) AS (place, entry)",
        )
        .selectExpr(
            "doc_id",
            "place + 1 AS rank",
            "entry.neighbour_ids AS neighbour_id",
            "entry.distances AS distance",
        )
    )


def distance_curve(
    points: Points,
    neighbour: int = 1,
    recall: float | None = None,
    effort: Effort | None = None,
) -> DataFrame:
    """Return (rank, distance) with each row's distance to its `neighbour`-th nearest other row, in ascending order.

    With `recall`, the search is approximate, as in `nearest_neighbours`, and may overestimate some distances.
    """
    k = neighbour + 1
    replicated = points.distinct.selectExpr(
        "*", f"explode(sequence(1L, least(weight, {k}))) AS copy"
    )
    candidates = replicated.selectExpr(
        "id", "vector", "1L AS weight", f"copy = 1 AND weight < {k} AS searches"
    )
    neighbour_lists = points.distinct.join(
        _neighbour_lists(points, candidates, k, recall, SEED, effort), "id", "left"
    )
    distances = neighbour_lists.selectExpr(
        "id", f"IF(weight < {k}, get(distances, {neighbour}), 0D) AS distance"
    )
    rows = points.label_rows(distances).select("distance", "doc_id").dropna()
    return with_sequence_number(
        checkpointed(rows), ["distance", "doc_id"], "rank"
    ).select("rank", "distance")


def _neighbour_lists(
    points: Points,
    candidates: DataFrame,
    k: int,
    recall: float | None,
    seed: int,
    effort: Effort | None,
) -> DataFrame:
    """Return a sorted list of the `k` nearest `candidates` for each candidate that has `searches` set."""
    if not points.count:
        return candidates.sparkSession.createDataFrame([], LISTS)
    if recall is None:
        cells = wide_cells(candidates, points, seed)
        max_pivots = None
    else:
        cells = Cells.measure(
            candidates,
            centred(points, sample_pivots(points, APPROXIMATE_CELL_SIZE, seed=seed)),
        )
        max_pivots = _estimate_pivots_for_recall(
            points, candidates, cells, k, recall, seed
        )
    return nearest_lists(
        candidates.withColumn("spread", F.lit(0.5)), cells, k, 0.5, max_pivots, effort
    )


def _estimate_pivots_for_recall(
    points: Points,
    candidates: DataFrame,
    cells: Cells,
    k: int,
    recall: float,
    seed: int,
) -> int:
    """Estimate, in one pass, how many nearest pivots must be probed to reach `recall` on a sample.

    The target must be met both for all rows and for points without duplicates, which are the harder case.
    """
    singleton_count = points.distinct.where("weight = 1").count()
    probability = F.expr(
        f"{RECALL_SAMPLE_SIZE} * IF(weight = 1, 1 / {max(singleton_count, 1)}, weight / {points.weight})"
    )
    sample = collect_sample(points.distinct, probability, seed + 1)
    sample_index = DistanceIndex(sample.vector)
    rings = cells.rings

    def select_k_nearest(squared_distances: np.ndarray, cell_ids: np.ndarray) -> tuple:
        nearest = np.argpartition(
            squared_distances, min(k, squared_distances.shape[1]) - 1, axis=1
        )[:, :k]
        return np.take_along_axis(
            squared_distances, nearest, axis=1
        ), np.take_along_axis(cell_ids, nearest, axis=1)

    def search_batch(batch: pa.RecordBatch) -> tuple:
        vectors = batch_to_block(batch).vector
        squared_distances = sample_index.squares(vectors)[0].T
        return select_k_nearest(
            squared_distances,
            np.broadcast_to(rings.locate(vectors)[0], squared_distances.shape),
        )

    _, neighbour_cells = tree_aggregate(
        candidates.select("vector"),
        search_batch,
        lambda a, b: select_k_nearest(*map(np.hstack, zip(a, b))),
    )
    probe_ranks = (
        np.argsort(np.argsort(rings.pivots.squares(sample.vector)[0], axis=1), axis=1)
        + 1
    )
    required_probes = np.take_along_axis(probe_ranks, neighbour_cells, axis=1)
    return max(
        int(
            np.quantile(
                required_probes.ravel(),
                recall,
                weights=np.repeat(sample_weights, required_probes.shape[1]),
                method="inverted_cdf",
            )
        )
        for sample_weights in (sample.weight / sample.chance, sample.weight == 1)
        if sample_weights.any()
    )
