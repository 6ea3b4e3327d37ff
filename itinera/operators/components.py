"""Connected components of a graph represented as a DataFrame of edges."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.operators.joins import lookup, union_all
from itinera.operators.sizing import estimated_bytes
from itinera.sources.scratch import staged

# A task contracts this many Arrow batches of edges at a time, a million edges by default.
BATCHES_PER_CONTRACTION = 100

# Target partition size. There are many short star passes, so they use only as many tasks as the data size requires.
EDGE_BYTES_PER_TASK = 2**22

# Passes run per job when the edges fit in one task. They are batched because the driver retains every job's plan.
PASSES_PER_ROUND = 3


def local_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes of an in-memory graph and their roots. A root is its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = endpoints[: len(src)], endpoints[len(src) :]
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the nodes in the two bigint columns of `edges`, except each component's smallest.

    That smallest node is the component id. Each task first contracts its own edges, so `star_components` only has to
    resolve connections across tasks.
    """
    rebalanced_edges = _orient_edges(edges).hint("rebalance", "low")
    return star_components(
        rebalanced_edges.mapInArrow(_contract_edges, "node bigint, root bigint")
    )


def star_components(edges: DataFrame) -> DataFrame:
    """Compute the same result as `connected_components` using only joins and aggregations.

    Uses the alternating large-star/small-star algorithm of Kiveris et al. (2014), which always converges and needs few
    passes even for a long chain. Components that have converged to a star are excluded from later passes.
    """
    stars = []
    while True:
        edges = _materialise_edges(edges)
        fits_one_task = estimated_bytes(edges) < EDGE_BYTES_PER_TASK
        flagged = _in_few_tasks(
            staged(
                _flag_converged_edges_single_task(edges)
                if fits_one_task
                else _flag_converged_edges(edges)
            )
        )
        stars.append(
            flagged.where("is_done").selectExpr("high AS node", "low AS component")
        )
        edges = flagged.where("NOT is_done").select("high", "low")
        if edges.isEmpty():
            return _in_few_tasks(union_all(stars))
        edges = (
            _passes_in_one_task(edges)
            if fits_one_task
            else _small_star(_materialise_edges(_large_star(edges)))
        )


def _orient_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("a", "b")
        .where("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )


def _materialise_edges(edges: DataFrame) -> DataFrame:
    return _in_few_tasks(staged(_orient_edges(edges).distinct()))


def _in_few_tasks(staged_df: DataFrame) -> DataFrame:
    return staged_df.coalesce(estimated_bytes(staged_df) // EDGE_BYTES_PER_TASK + 1)


def _flag_converged_edges(edges: DataFrame) -> DataFrame:
    """Add `is_done`, which is true if the edge's component is a star centred on its smallest node.

    A node violates the star shape if it has a smaller neighbour and a degree above one. An edge has converged if
    neither its low endpoint nor any neighbour of that endpoint is such a node.
    """
    endpoints = edges.selectExpr("posexplode(array(low, high)) AS (is_high, node)")
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    violating_nodes = staged(
        degrees.where("is_high = 1 AND degree > 1").selectExpr("node AS high")
    )
    unconverged = staged(
        lookup(edges, violating_nodes, "high", "low", "inner")
        .select("low")
        .union(violating_nodes)
        .distinct()
    )
    joined = lookup(
        edges, unconverged.selectExpr("low", "true AS is_tangled"), "low", spread="high"
    )
    return joined.selectExpr("high", "low", "is_tangled IS NULL AS is_done")


def _flag_converged_edges_single_task(edges: DataFrame) -> DataFrame:
    """Compute the same result as `_flag_converged_edges` using window functions instead of joins."""
    endpoints = edges.selectExpr(
        "high", "low", "posexplode(array(low, high)) AS (is_high, node)"
    )
    violation_sql = "max(is_high) OVER (PARTITION BY node) = 1 AND count(*) OVER (PARTITION BY node) > 1 AS is_knot"
    flagged = endpoints.selectExpr("*", violation_sql).selectExpr(
        "*", "NOT max(is_knot) OVER (PARTITION BY low) AS is_done"
    )
    return flagged.where("is_high = 1").select("high", "low", "is_done")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return lookup(edges, min_neighbours, "low", spread="high").selectExpr(
        "high AS a", "coalesce(smallest, low) AS b"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(
        edges,
        edges.groupBy("high").agg(F.min("low").alias("smallest")),
        "high",
        spread="low",
    )
    return joined.selectExpr("IF(low = smallest, high, low) AS a", "smallest AS b")


def _passes_in_one_task(edges: DataFrame) -> DataFrame:
    """Alternate large-star and small-star passes. Skew is harmless in a single task, so windows replace the joins."""
    for _ in range(PASSES_PER_ROUND):
        adjacency = edges.selectExpr("stack(2, low, high, high, low) AS (node, other)")
        large_star = adjacency.selectExpr(
            "*", "least(node, min(other) OVER (PARTITION BY node)) AS tie"
        ).where("other > node")
        with_min_neighbour = large_star.selectExpr(
            "other", "tie", "min(tie) OVER (PARTITION BY other) AS low"
        )
        edges = with_min_neighbour.selectExpr(
            "IF(tie = low, other, tie) AS high", "low"
        ).distinct()
    return edges


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(chunk)
        nodes, roots = local_components(
            edges["high"].to_numpy(), edges["low"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "root": roots})
