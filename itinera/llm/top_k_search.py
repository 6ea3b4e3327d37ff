"""Exact top-k search by inner product, with the three-phase uniform threshold algorithm (Cao and Wang, 2004).

The dimensions are split round-robin into a few lists, so that a score is the sum of one partial score per list.

1. Each candidate shard returns the top entries of its lists with their full scores. The k-th best of these is a lower
   bound on the query's true k-th score.
2. That lower bound, divided by the number of lists, is sent to all shards as the cutoff. Any candidate that reaches the
   lower bound reaches the cutoff in at least one list, so only entries at or above the cutoff are needed.
3. Candidates whose upper bound is too low are pruned, and the missing partial scores of the rest are looked up.

Queries are scored against shards in blocks of bounded size. Each block-shard pair emits at most k rows per query.
"""

import pickle
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.llm.arrays import run_ids_from_lengths, ranges
from itinera.operators.blocks import row_slices
from itinera.operators.ranking import top_k_per_group
from itinera.operators.vectors.distances import smallest_k_per_row
from itinera.sources.scratch import staged

DEFAULT_NUM_LISTS = 2

# Approximate number of vector components in each query block and each candidate shard.
BLOCK_NUMBERS = 2**21
MAX_TASKS = 2**17

_INT64_INFO = np.iinfo(np.int64)
_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


class _VectorBlock(NamedTuple):
    """Vectors sorted by id. `floors` holds a lower bound on the k-th score of each."""

    ids: np.ndarray
    vectors: np.ndarray
    floors: np.ndarray


class _Lists(NamedTuple):
    """Partial scores of a query batch against one shard, with the queries' lower bounds in `floors`.

    `local` is indexed by (list, query, candidate), and `own` is a mask of self-matches. A cell is the flat index of a
    (query, candidate) pair.
    """

    local: np.ndarray
    floors: np.ndarray
    own: np.ndarray

    def look_up(self, cells: np.ndarray) -> np.ndarray:
        """Return the partial scores of `cells` as integers, with one row per list."""
        return self.local.reshape(len(self.local), -1)[:, cells].astype(
            self.floors.dtype
        )


def quantise_embeddings(
    embeddings: DataFrame, scale: int, column: str = "embedding"
) -> DataFrame:
    """Return (vec_id, vector), quantising each component to floor(`scale` * x).

    The vector is null if any component is null or non-finite.
    """
    all_finite = F.forall(column, lambda x: F.abs(x.cast("double")) < float("inf"))
    return embeddings.select(
        "vec_id",
        F.when(
            all_finite, F.transform(column, lambda x: F.floor(x.cast("double") * scale))
        ).alias("vector"),
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, lists: int = DEFAULT_NUM_LISTS
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top `k` candidates by inner product.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Self-matches by id are excluded,
    ties go to the smaller id, and all candidates are returned if there are fewer than `k`. Rows with a null id, vector
    or component are dropped, and duplicate ids keep only the smallest vector. Shorter vectors are zero-padded. Scores
    are exact, but are clipped to the int64 range. If either input is empty, the result is empty.
    """
    if k < 1 or lists < 1:
        raise ValueError("k and the number of lists must be at least 1")
    queries = staged(_clean_vectors(queries))
    candidates = staged(_clean_vectors(candidates))
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = _choose_block_count(queries, 1)
    num_shards = _choose_block_count(candidates, parallelism)
    index = staged(
        _pack_blocks(
            candidates.withColumn("floor", F.lit(None)), num_shards, max_twins=k + 1
        )
    )

    def search_top_k(
        bounded_queries: DataFrame, choose: Callable[..., np.ndarray]
    ) -> DataFrame:
        scan = partial(_scan, choose=choose, k=k, lists=lists)
        scores = _scan_block_pairs(
            _pack_blocks(bounded_queries, num_blocks),
            num_blocks,
            index,
            num_shards,
            scan,
        )
        return top_k_per_group(scores, "query_id", [F.desc("score"), "vec_id"], k)

    initial_top_k = search_top_k(queries.withColumn("floor", F.lit(None)), _list_heads)
    lower_bounds = initial_top_k.where(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    final_top_k = search_top_k(
        queries.join(lower_bounds, "vec_id", "left"), _sufficient_entries
    )
    return final_top_k.select("query_id", "rank", "vec_id", "score")


def _list_heads(lists: _Lists, k: int) -> np.ndarray:
    """Phase 1: select each query's top k + 1 cells from every list. The extra cell allows for a self-match."""
    _, num_queries, num_candidates = lists.local.shape
    top_indices = np.argpartition(lists.local, max(num_candidates - k - 1, 0))[
        ..., -k - 1 :
    ]
    return np.unique(top_indices + np.arange(num_queries)[:, None] * num_candidates)


def _sufficient_entries(lists: _Lists, k: int) -> np.ndarray:
    """Phase 2: select the cells that reach the cutoff in any list, pruning those that cannot be in the top k."""
    num_lists, _, num_candidates = lists.local.shape
    cutoffs = -(-lists.floors // num_lists)
    meets_cutoff = lists.local >= cutoffs.astype(lists.local.dtype)[:, None]
    cells = np.flatnonzero(meets_cutoff.any(axis=0) & ~lists.own)
    rows = cells // num_candidates
    is_known = meets_cutoff.reshape(num_lists, -1)[:, cells]
    upper_bounds = np.where(is_known, lists.look_up(cells), cutoffs[rows] - 1).sum(
        axis=0
    )

    # If all partial scores are known, the upper bound is the exact score, and k exact scores tighten the lower bound.
    lower_bounds = lists.floors.copy()
    exact_indices = np.flatnonzero(is_known.all(axis=0))
    upper_bounds = _as_longs(upper_bounds)
    top_k = exact_indices[
        smallest_k_per_row(
            rows[exact_indices], ~upper_bounds[exact_indices], exact_indices, k
        )
    ]
    kth = top_k[k - 1 :][
        rows[top_k[k - 1 :]] == rows[top_k[: max(len(top_k) - k + 1, 0)]]
    ]
    lower_bounds[rows[kth]] = np.maximum(lower_bounds[rows[kth]], upper_bounds[kth])
    return cells[upper_bounds >= lower_bounds[rows]]


def _scan(
    queries: _VectorBlock,
    shard: _VectorBlock,
    choose: Callable[..., np.ndarray],
    k: int,
    lists: int,
) -> pa.Table:
    """Compute full scores for the cells selected by `choose` and return the top `k` per query."""
    results = []
    for ids, partials in _local_lists(queries, shard, lists):
        cells = choose(partials, k)
        cells = cells[~partials.own.ravel()[cells]]
        (rows, columns), scores = np.divmod(cells, len(shard.ids)), _as_longs(
            partials.look_up(cells).sum(axis=0)
        )
        top_k = smallest_k_per_row(rows, ~scores, columns, k)
        results.append(
            pa.table(
                {
                    "query_id": ids[rows[top_k]],
                    "vec_id": shard.ids[columns[top_k]],
                    "score": scores[top_k],
                }
            )
        )
    return pa.concat_tables(results)


def _local_lists(
    queries: _VectorBlock, shard: _VectorBlock, num_lists: int
) -> Iterator[tuple[np.ndarray, _Lists]]:
    """Yield (query ids, partial scores) in batches, using the fastest dtype that represents every score exactly."""
    dim = min(queries.vectors.shape[1], shard.vectors.shape[1])
    max_score = num_lists * (
        dim * _max_abs_value(queries.vectors) * _max_abs_value(shard.vectors) + 2
    )
    dtype_by_limit = {2**24: np.float32, 2**53: np.float64, 2**62: np.int64}
    dtype = next(
        (dtype for limit, dtype in dtype_by_limit.items() if max_score < limit), object
    )
    lower_bounds = [
        (
            -max_score
            if bound == _INT64_INFO.min
            else min(max(bound, -max_score), max_score)
        )
        for bound in queries.floors.tolist()
    ]
    lower_bounds = np.array(lower_bounds, object if dtype is object else np.int64)
    left, right = (
        [block.vectors[:, n:dim:num_lists].astype(dtype) for n in range(num_lists)]
        for block in (queries, shard)
    )
    for rows in row_slices(len(queries.ids), len(shard.ids)):
        partials = np.stack(
            [
                query_part[rows] @ shard_part.T
                for query_part, shard_part in zip(left, right)
            ]
        )
        yield queries.ids[rows], _Lists(
            partials, lower_bounds[rows], queries.ids[rows, None] == shard.ids
        )


def _max_abs_value(vectors: np.ndarray) -> int:
    return max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)))


def _as_longs(scores: np.ndarray) -> np.ndarray:
    return scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)


def _clean_vectors(rows: DataFrame) -> DataFrame:
    typed_df = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    valid_df = typed_df.where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _choose_block_count(rows: DataFrame, min_blocks: int) -> int:
    """Return a block count that bounds the block size and is at least `min_blocks`, given that many rows."""
    num_rows, row_width = rows.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 0) + 2"
    ).first()
    return max(num_rows * row_width // BLOCK_NUMBERS + 1, min(min_blocks, num_rows))


def _pack_blocks(
    rows: DataFrame, num_blocks: int, max_twins: int | None = None
) -> DataFrame:
    """Hash-partition vectors into blocks and serialise each non-empty block as one (block, pack) row.

    `max_twins` caps identical vectors per block, keeping the smallest ids, as further duplicates cannot make the top k.
    """

    def serialise_block(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        lengths = pc.list_value_length(group["vector"]).to_numpy()
        values = pc.list_flatten(group["vector"]).to_numpy()
        min_dtype = np.min_scalar_type(
            max(-_max_abs_value(values) - 1, _INT64_INFO.min)
        )
        vectors = np.zeros((len(group), max(lengths.max(), 1)), min_dtype)
        vectors[run_ids_from_lengths(lengths), ranges(0, lengths)] = values
        block = (
            group["vec_id"].to_numpy(),
            vectors,
            group["floor"].fill_null(_INT64_INFO.min).to_numpy(),
        )
        if max_twins:
            duplicate_groups = np.unique(
                vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
            )[1]
            keep_indices = np.sort(
                smallest_k_per_row(duplicate_groups, block[0], block[0], max_twins)
            )
            block = tuple(column[keep_indices] for column in block)
        return pa.table({"block": group["block"][:1], "pack": [pickle.dumps(block)]})

    bucketed_df = rows.selectExpr(
        "vec_id",
        "vector",
        "bigint(floor) AS floor",
        f"pmod(xxhash64(vec_id), {num_blocks}) AS block",
    )
    return bucketed_df.groupBy("block").applyInArrow(
        serialise_block, "block bigint, pack binary"
    )


def _scan_block_pairs(
    queries: DataFrame,
    num_blocks: int,
    index: DataFrame,
    shards: int,
    scan: Callable[..., pa.Table],
) -> DataFrame:
    """Apply `scan` to every (query block, shard) pair and return the combined results."""

    def scan_pair(pair: pa.Table) -> pa.Table:
        if len(pair) < 2:
            return pa.table(
                dict.fromkeys(("query_id", "vec_id", "score"), np.zeros(0, np.int64))
            )
        return scan(
            *(
                _VectorBlock(*pickle.loads(payload))
                for payload in pair.sort_by("side")["pack"].to_pylist()
            )
        )

    query_side = queries.selectExpr(
        "pack", "0 AS side", "block", f"explode(sequence(0L, {shards - 1})) AS shard"
    )
    index_side = index.selectExpr(
        "pack", "1", f"explode(sequence(0L, {num_blocks - 1}))", "block"
    )
    num_tasks = min(num_blocks * shards, MAX_TASKS)
    pairs_df = query_side.union(index_side).withColumn(
        "task", F.expr(f"int((block * {shards} + shard) % {num_tasks})")
    )
    return (
        pairs_df.repartitionById(num_tasks, "task")
        .groupBy("task", "block", "shard")
        .applyInArrow(scan_pair, _SCORES_SCHEMA)
    )
