"""Helpers for running NumPy on Arrow batches, for vector arithmetic that is too slow as column expressions."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A batch of rows with one NumPy array per column; `vector` is a matrix.
Block = SimpleNamespace
Columns = Mapping[str, Any]

# Maximum number of partial aggregates merged at one node of the aggregation tree.
FAN_IN = 16

# Distance matrices are processed in chunks of about this many entries.
MAX_MATRIX_ENTRIES = 2**20

_PARTIALS_SCHEMA = "part bigint, summary binary"


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def grouped_lists(rows: np.ndarray, values: np.ndarray, row_count: int) -> pa.Array:
    """Group (row, value) pairs into one list per row. The pairs must be sorted by row."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32), values
    )


def batch_to_block(batch: pa.RecordBatch | pa.Table) -> Block:
    """Convert an Arrow batch to a block. The batch must be non-empty and contain no nulls."""
    columns = zip(batch.column_names, batch.columns)
    return Block(
        **{
            n: lists_to_matrix(c) if n == "vector" else c.to_numpy(zero_copy_only=False)
            for n, c in columns
        }
    )


def take(block: Block, rows: np.ndarray | slice) -> Block:
    """Select the given rows from a block."""
    return Block(**{name: column[rows] for name, column in vars(block).items()})


def row_slices(rows: int, columns: int) -> Iterator[slice]:
    """Split a `rows` by `columns` matrix into row slices that fit in the CPU cache."""
    step = max(MAX_MATRIX_ENTRIES // max(columns, 1), 16)
    return (slice(start, start + step) for start in range(0, rows, step))


def nullable_schema_ddl(rows: DataFrame) -> str:
    """Return the schema of `rows` as a DDL string with every column nullable."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in rows.dtypes)


def with_computed_columns(
    rows: DataFrame, compute: Callable[[Block], Columns], added_schema: str
) -> DataFrame:
    """Apply `compute` to each block and append the resulting columns, which `added_schema` declares."""

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                {
                    **dict(zip(batch.column_names, batch.columns)),
                    **compute(batch_to_block(batch)),
                }
            )

    return rows.mapInArrow(
        append_columns, f"{nullable_schema_ddl(rows)}, {added_schema}"
    )


def tree_aggregate(
    rows: DataFrame,
    summarise: Callable[[pa.RecordBatch], tuple],
    combine: Callable[[tuple, tuple], tuple],
    finalise: Callable[[tuple], tuple] | None = None,
) -> tuple | None:
    """Aggregate materialised `rows` into one tuple of arrays whose size is independent of the row count.

    Each task aggregates its own batches. The partial aggregates are then merged in a tree, in partition order, so the
    merge scales with the number of tasks and does not depend on their timing. `finalise` shrinks a large result on the
    executors before it is collected. Returns None if there are no rows.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = map(summarise, filter(len, batches))
        if (first := next(summaries, None)) is not None:
            yield pa.record_batch(
                _serialise_partial(
                    TaskContext.get().partitionId(), reduce(combine, summaries, first)
                )
            )

    return combine_parts(
        rows.mapInArrow(aggregate_partition, _PARTIALS_SCHEMA),
        rows.rdd.getNumPartitions(),
        combine,
        finalise,
    )


def combine_parts(
    partials: DataFrame,
    width: int,
    combine: Callable[[tuple, tuple], tuple],
    finalise: Callable[[tuple], tuple] | None = None,
) -> tuple | None:
    """Run the merge phase of `tree_aggregate` on rows of a pickled `summary` and a `part` index less than `width`."""

    def merge_serialised(parts: Iterable[tuple[int, bytes]]) -> tuple:
        return reduce(combine, (pickle.loads(summary) for _, summary in sorted(parts)))

    def merge_level(partials: DataFrame, is_last: bool) -> DataFrame:
        def merge_group(group: pa.Table) -> pa.Table:
            merged = merge_serialised(
                zip(group["part"].to_pylist(), group["summary"].to_pylist())
            )
            return pa.table(
                _serialise_partial(
                    group["parent"][0].as_py(), finalise(merged) if is_last else merged
                )
            )

        by_parent = partials.withColumn("parent", F.expr(f"part div {FAN_IN}")).groupBy(
            "parent"
        )
        return by_parent.applyInArrow(merge_group, _PARTIALS_SCHEMA)

    while width > FAN_IN:
        partials, width = merge_level(partials, is_last=False), -(-width // FAN_IN)
    parts = (merge_level(partials, is_last=True) if finalise else partials).collect()
    return merge_serialised(map(tuple, parts)) if parts else None


def added_up(left: tuple, right: tuple) -> tuple:
    """Merge two partial aggregates by element-wise addition."""
    return tuple(a + b for a, b in zip(left, right))


def _serialise_partial(part: int, summary: tuple) -> Columns:
    return {"part": [part], "summary": [pickle.dumps(tuple(summary))]}
