"""Exact DBSCAN clustering (Ester et al., 1996) at one or more radii from a single neighbour search.

The search computes core distances and a minimum spanning forest of mutual reachability (Campello et al., 2013). Each
distance is rounded up to the next radius, whose index is its `level`. The clusters at a radius are the connected
components of the forest's edges up to that level. Points are routed to cells once, for both counting and linking.

A dense group of near-duplicate vectors would produce quadratically many neighbour pairs. Instead, it falls in the inner
rings of one pivot, where it is counted in aggregate and is known to be connected without pairwise comparisons.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.functions.literals import long_array
from itinera.operators.blocks import (
    Block,
    Columns,
    grouped_lists,
    with_computed_columns,
)
from itinera.operators.components import connected_components, local_components
from itinera.operators.joins import lookup
from itinera.operators.ranking import with_sequence_number
from itinera.operators.vectors.cells import Cells, sample_pivots, visit_cells
from itinera.operators.vectors.distances import DistanceIndex, where
from itinera.operators.vectors.points import Points
from itinera.sources.scratch import checkpointed, staged

RADIUS = 0.075
MIN_NEIGHBOURS = 99
NOISE = -1

# Minimum average number of points per pivot.
CELL_SIZE = 128

# Bin edges of the inner rings, as fractions of the smallest radius.
_INNER_BIN_EDGES = (0.25, 0.5, 1)


@dataclass(frozen=True)
class DensityForest:
    """The result of one neighbour search over all `radii`. `links` is None if no radius has a core point.

    A link (id, node, level, core_level) applies at its level and above. Links with `is_edge` form the forest; the rest
    assign point `id` to the cluster of core point `node`, as either a core or a border point.
    """

    points: Points
    radii: list[float]
    links: DataFrame | None

    @classmethod
    def grow(
        cls,
        points: Points,
        radii: Sequence[float],
        min_neighbours: int = MIN_NEIGHBOURS,
    ) -> "DensityForest":
        radii = sorted(set(radii))
        if not points.count:
            return cls(points, radii, None)
        search = _NeighbourSearch(points, radii, enough=min_neighbours)
        core_level_sql = " + ".join(
            f"int({name} < {min_neighbours})" for name in search.count_names
        )
        core_levels_df = (
            search.counts()
            .selectExpr("id", f"{core_level_sql} AS core_level")
            .where(f"core_level < {len(radii)}")
        )
        return cls(points, radii, search.links(staged(core_levels_df)))

    def cut(self, radius: float) -> DataFrame:
        """Return the `dbscan` result at `radius`, which must be one of `radii`."""
        level = self.radii.index(radius)
        df = self.points.rows
        if self.links is None:
            return df.selectExpr("*", f"{NOISE} AS cluster", "'noise' AS kind")
        links_df = self.links.where(
            f"level <= {level} AND (core_level = level OR core_level > {level})"
        )
        assignments_df = _numbered_clusters(
            links_df.withColumn("is_core", F.col("core_level") <= level)
        )
        return self.points.label_rows(assignments_df).selectExpr(
            *df.columns,
            f"coalesce(cluster, {NOISE}) AS cluster",
            "CASE WHEN is_core THEN 'core' WHEN NOT is_core THEN 'border' ELSE 'noise' END AS kind",
        )


def core_points(
    points: Points, radius: float = RADIUS, min_neighbours: int = MIN_NEIGHBOURS
) -> DataFrame:
    """Add each row's exact `neighbours` count and an `is_core` flag for counts of at least `min_neighbours`."""
    counts_df = (
        _NeighbourSearch(points, [radius]).counts()
        if points.count
        else points.distinct.select("id", "weight")
    )
    labelled_df = points.label_rows(counts_df.toDF("id", "neighbours"))
    return labelled_df.withColumn("is_core", F.col("neighbours") >= min_neighbours)


def dbscan(
    points: Points, radius: float = RADIUS, min_neighbours: int = MIN_NEIGHBOURS
) -> DataFrame:
    """Label each row with its `cluster` and `kind`: `core`, `border` or `noise`.

    Core points connected by hops of at most `radius` form a cluster, numbered from 0 by smallest core `doc_id`.
    A border point takes the lowest cluster id among the core points within `radius` and never connects clusters.
    Noise points get cluster -1.
    """
    return DensityForest.grow(points, [radius], min_neighbours).cut(radius)


class _NeighbourSearch:
    """Routes points to the cells they must search. Counting stops early for points known to have `enough` neighbours."""

    def __init__(self, points: Points, radii: list[float], enough: float = np.inf):
        min_radius, max_radius = radii[0], radii[-1]
        bin_edges = (
            *(fraction * min_radius for fraction in _INNER_BIN_EDGES),
            2 * max_radius,
        )
        cells = Cells.measure(
            points.distinct,
            sample_pivots(points, CELL_SIZE, separation=2 * min_radius),
            bin_edges,
        )

        def route_to_cells(block: Block) -> Columns:
            num_points = len(block.id)
            rows, candidate_cells, max_distances = cells.in_reach(
                block.vector, np.full(num_points, max_radius)
            )
            is_covered = max_distances <= min_radius
            covered_counts = np.zeros(num_points, dtype=np.int64)
            np.add.at(
                covered_counts,
                rows[is_covered],
                cells.weights[candidate_cells[is_covered]],
            )
            needs_scan, (assigned_cells, pivot_distances) = ~is_covered & (
                covered_counts[rows] < enough
            ), cells.rings.locate(block.vector)
            cell_lists = {
                "visits": grouped_lists(rows, candidate_cells, num_points),
                "due": grouped_lists(
                    rows[needs_scan], candidate_cells[needs_scan], num_points
                ),
            }
            return {
                "cell": assigned_cells,
                "is_pivot": pivot_distances == 0,
                "counted": covered_counts,
                **cell_lists,
            }

        routing_schema = "cell bigint, is_pivot boolean, counted bigint, visits array<bigint>, due array<bigint>"
        self._routed = checkpointed(
            with_computed_columns(points.distinct, route_to_cells, routing_schema)
        )
        self._cells, self._radii = cells, radii
        self.count_names = [f"within_{level}" for level in range(len(radii))]

    def counts(self) -> DataFrame:
        """Count the rows within each radius of each `id`, including the point itself and its duplicates."""
        radii = self._radii
        count_columns = self.count_names

        def count_in_tile(
            queries: Block, members: Block, index: DistanceIndex
        ) -> Columns:
            weights = members.weight.astype(float)
            counts = [
                (in_radius @ weights).astype(np.int64)
                for in_radius in index.within_each(queries.vector, radii)
            ]
            return {
                name: column[counts[-1] > 0]
                for name, column in zip(["id", *count_columns], [queries.id, *counts])
            }

        queries_df = self._routed.selectExpr("id", "vector", "due AS visits")
        members_df = self._routed.select("id", "vector", "weight", "cell")
        schema = ", ".join(f"{name} bigint" for name in ["id", *count_columns])
        counts_df = visit_cells(
            self._cells.sizes, queries_df, members_df, count_in_tile, schema
        )
        counts_df = counts_df.union(
            self._routed.select("id", *["counted"] * len(count_columns))
        )
        return counts_df.groupBy("id").agg(
            *(F.sum(name).alias(name) for name in count_columns)
        )

    def links(self, core_levels_df: DataFrame) -> DataFrame | None:
        """Build the `DensityForest` links from the (id, core_level) of the points that are core at some radius.

        If a pivot is core at the smallest radius, the points in its inner rings that are also core at that radius are
        `anchored`: they are connected through the pivot and share one node id. Each pivot has one cell for its anchored
        points and one for its other core points.
        """
        radii = self._radii
        num_rings = self._cells.rings.per_pivot
        num_inner_rings = len(_INNER_BIN_EDGES)
        flagged_df = self._routed.join(core_levels_df, "id", "left").fillna(
            {"core_level": len(radii)}
        )
        inner_core_sql = (
            f"core_level = 0 AND cell % {num_rings} < {num_inner_rings} AS close"
        )
        flagged_df = flagged_df.selectExpr(
            "*", f"int(cell div {num_rings}) AS pivot", inner_core_sql
        )
        core_groups = flagged_df.where(f"core_level < {len(radii)}").groupBy(
            "pivot", "close"
        )
        num_pivots = len(self._cells.rings.pivots.targets)
        cell_sizes = np.zeros((num_pivots, 2), np.int64)
        anchor_nodes = np.zeros(num_pivots, np.int64)
        aggregations = F.expr("max(close AND is_pivot)"), F.count("*"), F.min("id")
        for pivot, _, is_anchored, size, min_id in core_groups.agg(
            *aggregations
        ).collect():
            if is_anchored:
                cell_sizes[pivot, 0], anchor_nodes[pivot] = size, min_id
            else:
                cell_sizes[pivot, 1] += size
        if not cell_sizes.any():
            return None

        # Links can be found from either endpoint, so anchored points only search the anchored cells of earlier pivots.
        anchored_cells_sql = f"filter(visits, c -> c % {num_rings} < {num_inner_rings} AND (NOT anchored OR c div {num_rings} < pivot))"
        other_cells_sql = f"IF(anchored, array(), transform(visits, c -> 2 * (c div {num_rings}) + 1))"
        routed_df = flagged_df.withColumn(
            "anchored", F.expr(f"close AND {long_array(cell_sizes[:, 0])}[pivot] > 0")
        ).selectExpr(
            "id",
            "vector",
            "core_level",
            f"IF(anchored, {long_array(anchor_nodes)}[pivot], id) AS node",
            "2L * pivot + int(NOT anchored) AS cell",
            f"array_union(transform({anchored_cells_sql}, c -> 2 * (c div {num_rings})), {other_cells_sql}) AS visits",
        )
        members_df = routed_df.where(f"core_level < {len(radii)}").drop("visits")
        schema = "id bigint, node bigint, level int, core_level int"
        links_df = visit_cells(
            cell_sizes.ravel(),
            routed_df,
            members_df,
            lambda *tile: _find_edges_in_tile(*tile, radii),
            schema,
        )
        membership_df = members_df.selectExpr(
            "id", "node", "core_level", "core_level", "false"
        )
        return staged(
            links_df.distinct()
            .selectExpr("*", "level = core_level AS is_edge")
            .union(membership_df)
        )


def _find_edges_in_tile(
    queries: Block, members: Block, index: DistanceIndex, radii: list[float]
) -> Columns:
    """Return the tile's minimum spanning forest, built level by level, plus the links of points not yet core."""
    reach_levels = np.full((len(queries.id), len(members.id)), len(radii), np.int16)
    for in_radius in index.within_each(queries.vector, radii):
        reach_levels -= in_radius
    reach_levels = np.maximum(reach_levels, members.core_level.astype(np.int16))
    nodes = members.node
    if (nodes == nodes[0]).all():
        reach_levels = reach_levels.min(axis=1, keepdims=True)
        nodes = nodes[:1]
    rows, columns = where(reach_levels < len(radii))
    reach_levels = reach_levels[rows, columns]
    core_levels = queries.core_level[rows]
    # Below its core level a point has few neighbours by definition, so it is safe to emit all of its links.
    is_border = reach_levels < core_levels
    links = [
        (
            queries.id[rows[is_border]],
            nodes[columns[is_border]],
            reach_levels[is_border],
            core_levels[is_border],
        )
    ]

    node_ids, node_indices = np.unique(
        np.concatenate([queries.node, nodes]), return_inverse=True
    )
    left = node_indices[rows]
    right = node_indices[len(queries.id) + columns]
    mutual_levels = np.maximum(reach_levels, core_levels)
    roots = np.arange(len(node_ids))
    for level in range(len(radii)):
        merged_roots, new_roots = local_components(
            roots[left[mutual_levels == level]], roots[right[mutual_levels == level]]
        )
        roots[merged_roots] = new_roots
        roots = roots[roots]
        links.append(
            (
                node_ids[merged_roots],
                node_ids[new_roots],
                *np.full((2, len(merged_roots)), level),
            )
        )
    return dict(
        zip(("id", "node", "level", "core_level"), map(np.concatenate, zip(*links)))
    )


def _numbered_clusters(links_df: DataFrame) -> DataFrame:
    """Return (id, is_core, cluster) for the core and border points."""
    components_df = connected_components(links_df.where("is_edge").select("id", "node"))
    membership_df = links_df.where("NOT is_edge")
    # A node id is the smallest id of the points it represents, so a component id is its smallest core point id.
    roots_df = (
        membership_df.where("id = node")
        .select("node")
        .join(components_df, "node", "left_anti")
        .toDF("component")
    )
    cluster_ids_df = with_sequence_number(roots_df, ["component"], "cluster", start=0)
    point_components_df = lookup(
        membership_df, components_df, "node", spread="id"
    ).withColumn("component", F.coalesce("component", "node"))
    labelled_df = lookup(point_components_df, cluster_ids_df, "component", spread="id")
    return labelled_df.groupBy("id", "is_core").agg(
        F.expr("int(min(cluster)) AS cluster")
    )
