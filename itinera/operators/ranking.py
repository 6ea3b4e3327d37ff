"""Ranking and row numbering that avoid moving a whole table, or a large group, into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itinera.functions.literals import long_array
from itinera.sources.scratch import checkpointed

Order = Sequence[Column | str]


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top `k` rows with a 1-based `rank`. Each task keeps a local top `k`; only `k` rows are ranked."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("rank"), "*")
    )


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: Order, k: int
) -> DataFrame:
    """Return the top `k` rows of each group with a 1-based `rank`.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only `k` rows per input task.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the largest `order_col` per key, plus any `extra_aggs`. `order_col` must not have ties.

    This is an aggregation, so it supports streaming, partially aggregates hot keys before the shuffle and allows
    column pruning.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    return df.groupBy(*key_cols).agg(
        *(
            F.expr(f"max_by(`{name}`, `{order_col}`) AS `{name}`")
            for name in value_cols
        ),
        *extra_aggs,
    )


def with_sequence_number(
    df: DataFrame, order_by: Order, output_col: str, start: int = 1
) -> DataFrame:
    """Add a gapless sequence number beginning at `start`. `order_by` must uniquely identify each row.

    Rows are range-partitioned, sorted and checkpointed, then each partition is offset by the row count of the
    preceding ones. The result depends only on `order_by`, not on the input partitioning.
    """
    sorted_df = checkpointed(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_row")).collect()
    )
    row_counts = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    min_ids = row_counts.copy()
    for partition_id, row_count, min_id in partition_stats:
        row_counts[partition_id], min_ids[partition_id] = row_count, min_id
    offsets = [
        first_seq - min_id
        for first_seq, min_id in zip(accumulate(row_counts, initial=start), min_ids)
    ]
    return sorted_df.withColumn(
        output_col, F.expr(f"_row + {long_array(offsets)}[_range]")
    ).drop("_range", "_row")
