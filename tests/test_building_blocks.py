import numpy as np
import pytest
from pyspark.sql import functions as F

from itinera.operators import blocks, components
from itinera.operators.joins import lookup, sparse_lookup, split_by_keys
from itinera.operators.ranking import (
    latest_per_key,
    top_k,
    top_k_per_group,
    with_sequence_number,
)
from itinera.operators.sampling import exact_samples
from itinera.session import run_concurrently
from itinera.sources.scratch import staged
from tests.rows import make_df, tuples
from tests.traffic import measure_stage_metric


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    return spark.range(6000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7L WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, no_broadcast, skewed, how):
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS value")
    assert tuples(lookup(skewed, lookup_df, "key", "id", how)) == tuples(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_lookup_spreads_hot_and_null_keys_across_partitions(
    spark, no_broadcast, configure, skewed
):
    configure("spark.sql.adaptive.enabled", "false")
    joined = lookup(
        skewed, spark.range(3000).selectExpr("id AS key", "-id AS value"), "key", "id"
    )
    partition_sizes = np.bincount(
        [row[0] for row in joined.select(F.spark_partition_id(), "value").collect()]
    )
    assert partition_sizes.max() < 0.22 * partition_sizes.sum()


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_lookup_matches_struct_keys_with_null_fields(spark, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    df = make_df(
        spark, id=[1, 2, 3], a=["x", None, "x"], b=[None, "x", "y"]
    ).selectExpr("id", "struct(a, b) AS key")
    joined = lookup(df, df.where("id < 3").toDF("match", "key"), "key", "id")
    assert tuples(joined.select("id", "match")) == [(1, 1), (2, 2), (3, None)]


def test_sequence_numbers_are_contiguous_regardless_of_partitioning(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = np.random.default_rng(0).integers(-(2**62), 2**62, 500)
    for num_partitions in (1, 7):
        numbered = with_sequence_number(
            make_df(spark, value=values).repartition(num_partitions),
            ["value"],
            "number",
            start=10,
        )
        assert tuples(numbered) == list(zip(sorted(values), range(10, 510)))
    assert numbered.rdd.getNumPartitions() > 1
    assert with_sequence_number(spark.range(0), ["id"], "number").count() == 0


def test_top_k_and_latest_per_key(spark):
    df = make_df(
        spark,
        key=["a", "a", "a", None],
        position=[1, 3, 2, 0],
        value=["x", None, "y", "z"],
    )
    assert tuples(top_k(df, [F.desc("position")], 2).select("rank", "position")) == [
        (1, 3),
        (2, 2),
    ]
    assert tuples(
        top_k_per_group(df, "key", ["position"], 2).select("position", "rank")
    ) == [(0, 1), (1, 1), (2, 2)]
    assert tuples(latest_per_key(df, ["key"], "position")) == [
        (None, 0, "z"),
        ("a", 3, None),
    ]


def test_samples_are_exact_size_uniform_and_deterministic(spark):
    df = spark.range(5000)
    sampled = tuples(exact_samples(df, "id", [10, 1000]))
    assert sampled == tuples(
        exact_samples(df.orderBy(F.desc("id")).repartition(3), "id", [10, 1000])
    )
    assert sampled != tuples(exact_samples(df, "id", [10, 1000], seed=7))
    assert len(set(sampled)) == 1010
    decile_counts = np.bincount([key // 500 for size, key in sampled if size == 1000])
    assert np.abs(decile_counts - 100).max() < 5 * np.sqrt(90)
    assert exact_samples(df, "id", [9999]).count() == 5000


@pytest.mark.parametrize("filter_words", [1, 2**18])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_sparse_lookup_matches_join_even_with_saturated_bloom_filter(
    spark, no_broadcast, monkeypatch, filter_words, how
):
    monkeypatch.setattr("itinera.operators.joins.FILTER_WORDS", filter_words)
    df = spark.range(3000).selectExpr("nullif(id, 7) AS key", "id AS word")
    lookup_df = spark.range(0, 4000, 20).selectExpr("id AS key", "-id AS bits")
    assert set(sparse_lookup(df, lookup_df, "key", how).collect()) == set(
        df.join(lookup_df, "key", how).collect()
    )


def test_bloom_filter_has_few_false_positives(spark):
    candidates, unmatched = split_by_keys(
        spark.range(30_000), spark.range(0, 30_000, 20), "id"
    )
    assert (
        1500 <= candidates.count() < 1510
        and candidates.count() + unmatched.count() == 30_000
    )


@pytest.mark.parametrize(
    "find", [components.connected_components, components.star_components]
)
def test_finds_chain_and_star_components_across_partitions(
    spark, configure, monkeypatch, find
):
    monkeypatch.setattr(components, "EDGE_BYTES_PER_TASK", 1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = np.random.default_rng(1).permutation(60).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 200)),
        (-5, 300),
        (300, -5),
        (400, 400),
    ]
    result = find(make_df(spark, **dict(zip("ab", zip(*edges)))))
    assert tuples(result) == [
        *((n, 0) for n in range(1, 60)),
        *((n, 100) for n in range(101, 200)),
        (300, -5),
    ]


@pytest.mark.parametrize("finish", [None, lambda summary: (summary[0][::-1],)])
def test_tree_aggregate_preserves_partition_order_across_levels(
    spark, monkeypatch, finish
):
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    [ids] = blocks.tree_aggregate(
        spark.range(0, 8, 1, 11),
        lambda batch: (batch["id"].to_pylist(),),
        blocks.added_up,
        finish,
    )
    assert ids == sorted(range(8), reverse=finish is not None)


def test_run_concurrently_raises_after_other_actions_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append(spark.range(3).count())]
        )
    assert completed == [3]


@pytest.mark.parametrize(
    "join", [sparse_lookup, lambda df, lookup_df, key: lookup(df, lookup_df, key, "id")]
)
def test_small_file_with_many_keys_is_not_broadcast(
    spark, configure, skewed, capsys, join
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1m")
    joined = join(skewed, staged(spark.range(150_000).toDF("key")), "key")
    joined.explain()
    assert (
        "BroadcastHashJoin [key" not in capsys.readouterr().out
        and joined.count() == 6000
    )


def test_star_components_uses_few_tasks_for_small_graph(spark, no_broadcast):
    chain = np.random.default_rng(1).permutation(200).tolist()
    result = []
    edges = staged(
        make_df(
            spark, a=[*chain[:-1], -5, 300, 400], b=[*chain[1:], 300, -5, 400]
        ).coalesce(1)
    )
    assert (
        measure_stage_metric(
            spark,
            lambda: result.extend(tuples(components.star_components(edges))),
            "numCompleteTasks",
        )
        < 16
    )
    assert result == [*((n, 0) for n in range(1, 200)), (300, -5)]


@pytest.mark.parametrize(
    "step, bytes_per_task", [("_passes_in_one_task", 2**22), ("_large_star", 1)]
)
def test_converged_stars_are_excluded_from_later_iterations(
    spark, monkeypatch, step, bytes_per_task
):
    original_step = getattr(components, step)
    edge_counts = []
    monkeypatch.setattr(components, "EDGE_BYTES_PER_TASK", bytes_per_task)
    monkeypatch.setattr(
        components,
        step,
        lambda edges: edge_counts.append(edges.count()) or original_step(edges),
    )
    chain = [(n + 1, n) for n in range(8)]
    stars = [(n, n - n % 10) for n in range(100, 1100) if n % 10]
    result = components.star_components(
        spark.createDataFrame([*chain, *stars], "a bigint, b bigint")
    )
    assert tuples(result) == [*((n, 0) for n in range(1, 9)), *stars]
    assert max(edge_counts) == len(chain)


def test_lookup_skips_salting_without_hot_keys(spark, no_broadcast, capsys):
    df = spark.range(5000).selectExpr("id", "id AS key")
    lookup_df = spark.range(0, 5000, 2).toDF("key")
    joined = lookup(df, lookup_df, "key", "id", "inner")
    joined.explain()
    assert "_salt" not in capsys.readouterr().out and tuples(joined) == [
        (n, n) for n in range(0, 5000, 2)
    ]
