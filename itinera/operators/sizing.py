"""DataFrame size estimates, and the join and partitioning decisions based on them."""

from pyspark.sql import DataFrame

from itinera.sources.scratch import staged

# Spark's minimum split size for a scan task, and the smaller size that justifies a task for expensive per-row work.
SCAN_BYTES_PER_TASK = 2**22
HEAVY_BYTES_PER_TASK = 2**16

# Per-row hash table overhead, on top of the column values.
ROW_OVERHEAD_BYTES = 32

# Skip the row count when the input files are at most this fraction of the broadcast threshold.
SKIP_COUNT_FRACTION = 1 / 4


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size statistic: measured for files, an upper estimate after aggregations and joins."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def file_bytes(df: DataFrame) -> int:
    """Return the total size of the files `df` reads, or 0 for non-file sources. Joins do not inflate this value."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    relations = (
        leaf.relation() for leaf in sources if leaf.nodeName() == "LogicalRelation"
    )
    return sum(
        rel.sizeInBytes()
        for rel in relations
        if rel.getClass().getSimpleName() == "HadoopFsRelation"
    )


def is_broadcastable(df: DataFrame, size_bytes: int | None = None) -> bool:
    """Return whether `df` fits the session's broadcast threshold, by `size_bytes` if given or else by row count.

    Spark's statistic is a fraction of the compressed file size, so it underestimates a narrow column with many rows.
    """
    threshold = _get_broadcast_threshold(df)
    if (estimated_bytes(df) if size_bytes is None else size_bytes) > threshold:
        return False
    if size_bytes is not None or _is_tiny(df):
        return True
    return (
        df.count() * (df._jdf.schema().defaultSize() + ROW_OVERHEAD_BYTES) <= threshold
    )


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint the right side of a join: broadcast if `is_broadcastable`, else sort-merge to keep it off the driver."""
    return df.hint("broadcast" if is_broadcastable(df) else "merge")


def with_size_stats(df: DataFrame) -> DataFrame:
    """Stage `df`, unless tiny, to get usable size statistics. Spark estimates an aggregate at its input size."""
    return df if _is_tiny(df) else staged(df)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small DataFrame so expensive per-row work uses more cores. Large DataFrames are unchanged."""
    size_bytes = estimated_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(size_bytes // HEAVY_BYTES_PER_TASK, cores)
    if num_partitions < 2 * (size_bytes // SCAN_BYTES_PER_TASK + 1):
        return df
    # Sort because row order after a shuffle is non-deterministic, and floating-point sums depend on it.
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _is_tiny(df: DataFrame) -> bool:
    max_bytes = SKIP_COUNT_FRACTION * _get_broadcast_threshold(df)
    return estimated_bytes(df) <= max_bytes and file_bytes(df) <= max_bytes
