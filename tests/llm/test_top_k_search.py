import numpy as np
import pytest
from pyspark.sql import functions as F

from itinera.llm import top_k_search
from itinera.llm.top_k_search import quantise_embeddings, top_inner_products
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES
from tests.rows import tuples


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")


def all_products(queries, candidates, k: int) -> list[tuple]:
    def score(left, right) -> int:
        return min(max(sum(x * y for x, y in zip(left, right)), -(2**63)), 2**63 - 1)

    results = []
    for query_id, query_vector in sorted(queries):
        top_k = sorted(
            (-score(query_vector, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize(
    ("lists", "largest"), [(2, 3), (3, 100), (1, 10**5), (9, 10**8), (2, 2**31)]
)
def test_search_matches_brute_force_across_blocks_and_magnitudes(
    spark, monkeypatch, lists, largest
):
    monkeypatch.setattr(top_k_search, "BLOCK_NUMBERS", 400)
    vectors = np.random.default_rng(lists).integers(
        -largest, largest, (300, 8), endpoint=True
    )
    vectors[::3], vectors[5], vectors[10] = vectors[0], 0, -np.abs(vectors[10])
    rows = list(enumerate(vectors.tolist()))
    result = top_inner_products(table(spark, rows[::5]), table(spark, rows), 5, lists)
    assert tuples(result) == all_products(rows[::5], rows, 5)


def test_cutoff_prunes_most_candidates_and_retains_top_k():
    rng = np.random.default_rng(1)
    queries = rng.integers(-99, 100, (16, 64))
    candidates = rng.integers(-99, 100, (20_000, 64))
    scores = queries @ candidates.T
    unset_bounds = np.full(20_000, np.iinfo(np.int64).min)
    shard = top_k_search._VectorBlock(np.arange(20_000), candidates, unset_bounds)

    def compute_selection_mask(select_entries, lower_bounds) -> np.ndarray:
        [(_, partial_scores)] = top_k_search._local_lists(
            top_k_search._VectorBlock(-1 - np.arange(16), queries, lower_bounds),
            shard,
            2,
        )
        return np.isin(
            np.arange(scores.size), select_entries(partial_scores, 5)
        ).reshape(scores.shape)

    lower_bounds = np.sort(
        np.where(
            compute_selection_mask(top_k_search._list_heads, unset_bounds[:16]),
            scores,
            unset_bounds,
        )
    )[:, -5]
    candidate_mask = compute_selection_mask(
        top_k_search._sufficient_entries, lower_bounds
    )
    assert (
        candidate_mask[scores >= np.sort(scores)[:, [-5]]].all()
        and candidate_mask.mean() < 0.1
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    nan, infinity = float("nan"), float("inf")
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0]),
        (1, [1.0]),
        (2, []),
        (3, [-1.0, 2.0, 9.0]),
        (3, [0.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (4, None),
        (5, [1.0, None]),
        (6, [nan, 1.0]),
        (7, [infinity, 1.0]),
        (8, [1.0, -infinity]),
    ]
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMN_NAMES, "vector", "floor", "rank", "query_id"],
        F.lit("mine"),
    )
    vectors_df = quantise_embeddings(
        spark.createDataFrame(
            rows, "vec_id bigint, embedding array<float>"
        ).withColumns(extra_columns),
        256,
    )
    valid_rows = [(0, [128, -1]), (1, [256]), (2, []), (3, [-256, 512, 2304])]
    conflicting_df = vectors_df.withColumns(
        {name: value for name, value in extra_columns.items() if name != "vector"}
    )
    assert tuples(
        top_inner_products(conflicting_df, conflicting_df, 5)
    ) == all_products(valid_rows, valid_rows, 5)


def test_empty_input_or_single_vector_returns_no_rows(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(1, [1])])
    assert all(
        top_inner_products(*inputs, 5).collect() == []
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    )
