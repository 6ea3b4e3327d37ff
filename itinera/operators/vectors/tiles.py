"""Pairwise comparison of points in tiles of bounded size.

*Candidates* (members) belong to a cell, and *queries* (visitors) are routed to the cells they must be compared with.
However large a cell is, it is split into tiles of a few thousand queries by a few thousand candidates. A task
immediately reduces each tile to a few rows per query, so pairs of points are never emitted or shuffled.

When a query may need most cells, replicating it to each would make the shuffle quadratic in the number of points. Both
sides are then checkpointed once, in *bundles*, and a task processes one pair of bundles at a time.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.functions.literals import arrow_schema, long_array
from itinera.operators.blocks import Block, Columns, batch_to_block, row_slices, take
from itinera.operators.vectors.distances import DistanceIndex
from itinera.sources.scratch import checkpointed

# Takes a slice of a tile's queries, its candidates sorted by id and their distance index; returns the output columns.
Kernel = Callable[[Block, Block, DistanceIndex], Columns]

# Combines partial results into fewer rows with the same schema.
Merger = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Points per side of a tile. Small tiles keep all cores busy on small inputs; large ones shuffle less per pair.
MIN_SIDE, MAX_SIDE = 1024, 16384
PAIRS_PER_TASK = 2**27
TILES_PER_TASK = 1024
MAX_TASKS = 2**17

# Approximate maximum number of points per bundle (14 MB at 50 dimensions).
MAX_BUNDLE = 2**15

# When results can be merged, the candidates for each query bundle are split across this many tasks.
TASKS_PER_BUNDLE = 8


def choose_tile_size(spark: SparkSession, num_pairs: float) -> int:
    """Return a side length that gives about two tiles per core."""
    return min(choose_bundle_size(spark, num_pairs), MAX_SIDE)


def choose_bundle_size(spark: SparkSession, num_pairs: float) -> int:
    """Return a bundle size that gives about two pairs of bundles per core."""
    return min(
        max(
            math.isqrt(int(num_pairs) // (2 * spark.sparkContext.defaultParallelism)),
            MIN_SIDE,
        ),
        MAX_BUNDLE,
    )


def tile_reports(
    kernel: Kernel, queries: Block, candidates: Block
) -> Iterator[Columns]:
    """Apply `kernel` to a tile, one slice of queries at a time."""
    index = DistanceIndex(candidates.vector)
    return (
        kernel(take(queries, row_slice), candidates, index)
        for row_slice in row_slices(len(queries.id), len(candidates.id))
    )


def compare_in_cells(
    queries: DataFrame,
    candidates: DataFrame,
    query_counts: np.ndarray,
    candidate_counts: np.ndarray,
    kernel: Kernel,
    schema: str,
    tile_size: int | None = None,
) -> DataFrame:
    """Compare each query with each candidate in the same `cell` exactly once, and return all `kernel` results.

    Both sides have `cell`, `id` and `vector`; the counts are their rows per cell.
    """
    spark = queries.sparkSession
    num_pairs = float(np.dot(query_counts.astype(float), candidate_counts))
    tile_size = tile_size or choose_tile_size(spark, num_pairs)
    has_pairs = (query_counts > 0) & (candidate_counts > 0)
    tile_rows = -(-query_counts // tile_size) * has_pairs
    tile_columns = -(-candidate_counts // tile_size) * has_pairs

    query_columns = queries.columns
    candidate_columns = candidates.columns
    output_schema = arrow_schema(schema)

    def compare_tile(tile: pa.Table) -> pa.Table:
        tile_queries = tile.select(query_columns).filter(tile["_visiting"])
        tile_candidates = tile.select(candidate_columns).filter(
            pc.invert(tile["_visiting"])
        )
        if not len(tile_queries) or not len(tile_candidates):
            return output_schema.empty_table()
        # Row order is nondeterministic. Sort so that a retried task reproduces the failed attempt's partial output.
        results = tile_reports(
            kernel,
            batch_to_block(tile_queries.sort_by("id")),
            batch_to_block(tile_candidates.sort_by("id")),
        )
        return pa.concat_tables(
            pa.table(result, schema=output_schema) for result in results
        )

    replicated_queries = _in_tiles(
        queries, "_row", tile_rows, "_column", tile_columns
    ).selectExpr("*", "true AS _visiting")
    replicated_candidates = _in_tiles(
        candidates, "_column", tile_columns, "_row", tile_rows
    ).selectExpr("*", "false AS _visiting")
    tile_counts = tile_rows * tile_columns
    target_tasks = max(
        spark.sparkContext.defaultParallelism,
        num_pairs / PAIRS_PER_TASK,
        tile_counts.sum() / TILES_PER_TASK,
    )
    num_tasks = max(int(min(target_tasks, tile_counts.sum(), MAX_TASKS)), 1)
    # Assign tiles round-robin. With only a few per task, hash partitioning would cause severe skew.
    tile_id_sql = f"{_cell_lookup_sql(tile_counts.cumsum() - tile_counts)} + _row * {_cell_lookup_sql(tile_columns)} + _column AS _tile"
    combined = replicated_queries.unionByName(
        replicated_candidates, allowMissingColumns=True
    ).selectExpr("*", tile_id_sql)
    partitioned = combined.selectExpr(
        "*", f"int(_tile % {num_tasks}) AS _task"
    ).repartitionById(num_tasks, "_task")
    return partitioned.groupBy("_task", "_tile").applyInArrow(compare_tile, schema)


def compare_all_pairs(
    queries: DataFrame,
    candidates: DataFrame,
    query_count: int,
    candidate_count: int,
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Run `compare_in_cells` with all points in one cell, for exact results that need every pairwise distance."""
    sides = (points.withColumn("cell", F.lit(0)) for points in (queries, candidates))
    return compare_in_cells(
        *sides, np.array([query_count]), np.array([candidate_count]), kernel, schema
    )


def compare_bundles(
    queries: DataFrame,
    candidates: DataFrame,
    num_query_bundles: int,
    num_candidate_bundles: int,
    compare_blocks: Callable[[Block, Block], Iterator[Columns]],
    schema: str,
    merge: Merger | None = None,
) -> DataFrame:
    """Apply `compare_blocks` to each pair of query and candidate bundles, both sorted by `id`, and return all results.

    Candidates must have a `bundle` number; queries are hash-partitioned evenly. Each point is shuffled once.
    With `merge`, a task compares its queries with a subset of the bundles and merges the results, so that the rows
    per query do not grow with the number of bundles.
    """
    output_schema = arrow_schema(schema)

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(batch["visitors"], batch["members"])
        )
        for query_bundle, group in groupby(pairs, itemgetter(0)):
            query_block = pickle.loads(query_bundle.as_buffer())
            for result in (
                result
                for _, candidate_bundle in group
                for result in compare_blocks(
                    query_block, pickle.loads(candidate_bundle.as_buffer())
                )
            ):
                yield from filter(
                    len, pa.table(result, schema=output_schema).to_batches()
                )

    bucketed_queries = queries.withColumn(
        "bundle", F.pmod(F.xxhash64("id"), F.lit(max(num_query_bundles, 1)))
    )
    query_bundles = _pack_bundles(bucketed_queries, num_query_bundles, "visitors")
    candidate_bundles = _pack_bundles(candidates, num_candidate_bundles, "members")
    # Spark streams the left side of a Cartesian product and buffers only the right side.
    pairs = (
        candidate_bundles.coalesce(TASKS_PER_BUNDLE) if merge else candidate_bundles
    ).crossJoin(query_bundles.hint("shuffle_replicate_nl"))
    return pairs.mapInArrow(
        (
            (lambda batches: merge(compare_partition(batches)))
            if merge
            else compare_partition
        ),
        schema,
    )


def _pack_bundles(points: DataFrame, num_bundles: int, output_column: str) -> DataFrame:
    """Checkpoint one partition per `bundle`, with its points serialised as a block in a single row."""

    def serialise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := list(filter(len, batches)):
            bundle = (
                pa.Table.from_batches(non_empty_batches)
                .drop_columns("bundle")
                .sort_by("id")
            )
            yield pa.record_batch(
                {output_column: [pickle.dumps(batch_to_block(bundle))]}
            )

    partitioned = points.repartitionById(
        max(num_bundles, 1), F.col("bundle").cast("int")
    )
    return checkpointed(
        partitioned.mapInArrow(serialise_partition, f"{output_column} binary")
    )


def _cell_lookup_sql(values: np.ndarray) -> str:
    """Build SQL for `values[cell]`, using a formula if the values are evenly spaced, as with many equal-sized cells."""
    steps = np.unique(np.diff(values))
    return (
        f"({values[0]}L + cell * {steps.sum()}L)"
        if len(steps) <= 1
        else f"{long_array(values)}[int(cell)]"
    )


def _in_tiles(
    points: DataFrame,
    bucket_column: str,
    bucket_counts: np.ndarray,
    replica_column: str,
    replica_counts: np.ndarray,
) -> DataFrame:
    """Hash each point into one bucket on its own side of the cell and replicate it to every bucket on the other."""
    bucket_sql = (
        f"pmod(xxhash64(id), {_cell_lookup_sql(bucket_counts)}) AS {bucket_column}"
    )
    replicas_sql = f"explode(sequence(0L, {_cell_lookup_sql(replica_counts - 1)})) AS {replica_column}"
    return points.where(f"{_cell_lookup_sql(bucket_counts)} > 0").selectExpr(
        "*", bucket_sql, replicas_sql
    )
