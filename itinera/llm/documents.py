"""Spark helpers shared by the operators for adding computed columns to documents and sampling them."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from itinera.functions.literals import arrow_schema
from itinera.llm.arrays import bounded_slices
from itinera.operators.blocks import Columns
from itinera.operators.joins import sparse_lookup
from itinera.operators.sampling import SEED
from itinera.sources.scratch import staged

# Python tasks process their input in chunks of this size (or one longer text) to bound memory usage.
CHUNK_BYTES = 2**20

# Spark keeps several off-heap copies of each text batch that it sends to Python.
BATCH_BYTES = 2**22
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def chunks(values: pa.Array, chunk_size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `chunk_size` bytes or elements, without splitting any string or list."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return (
        values[span]
        for span in bounded_slices(
            lengths.fill_null(0).to_numpy() + np.int64(1), chunk_size
        )
    )


@contextmanager
def returning_memory() -> Iterator[None]:
    """Switch Arrow to the system allocator (shared with NumPy) in the block, releasing unused memory on entry and exit.

    Python workers are reused across tasks and would otherwise retain the peak memory of both allocators.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()

    def switch_pool(pool: pa.MemoryPool) -> None:
        pa.set_memory_pool(pool)
        default_pool.release_unused()
        system_pool.release_unused()

    switch_pool(system_pool)
    try:
        yield
    finally:
        switch_pool(default_pool)


def bound_batches(spark: SparkSession) -> None:
    """Set the session's Arrow batch size to `BATCH_BYTES`, unless it is already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def unique_column_name(prefix: str) -> str:
    """Return a temporary column name that cannot collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().hex}"


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column with the same name."""
    name = unique_column_name("record")
    packed = df.withColumn(name, struct_col)
    return packed.withColumns(
        {field: F.col(name)[field] for field in packed.schema[name].dataType.names}
    ).drop(name)


def with_results(
    df: DataFrame,
    compute: Callable[[pa.Array], Columns],
    output_schema: str,
    source: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `compute` to each chunk of the `source` column and add the columns declared in `output_schema`.

    Only `source` is sent to Python. Each task gets its own copy of `compute` and everything it references.
    """
    fields = list(arrow_schema(output_schema))

    def compute_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with returning_memory():
            for chunk in (
                chunk for batch in batches for chunk in chunks(batch, chunk_bytes)
            ):
                result = pa.record_batch(dict(compute(chunk)))
                yield pa.StructArray.from_arrays(
                    [result[f.name].cast(f.type) for f in fields], fields=fields
                )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its output.
    compute_udf = F.arrow_udf(
        compute_chunks, StructType.fromDDL(output_schema)
    ).asNondeterministic()
    return with_fields(df, compute_udf(source))


def with_lookup(
    docs: DataFrame, key: Column, table: DataFrame
) -> tuple[DataFrame, str]:
    """Left join `table` to `docs` on `key` as a struct column, and return the result and that column's name.

    Most unmatched documents stay in their partitions, which avoids shuffling their texts.
    """
    key_col = unique_column_name("key")
    match_col = unique_column_name("found")
    packed = staged(
        table.select(
            F.col("key").alias(key_col),
            F.struct(*table.drop("key").columns).alias(match_col),
        )
    )
    return (
        sparse_lookup(docs.withColumn(key_col, key), packed, key_col).drop(key_col),
        match_col,
    )


def keeping_columns(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame], *extra_cols: str
) -> DataFrame:
    """Apply `step` and return its rows with only the original columns of `docs`, dropping any columns it adds.

    The step can read and modify `doc_id`, `text` and `extra_cols`. All other columns are passed through in a struct.
    """
    visible = ["doc_id", "text", *extra_cols]
    struct_col = unique_column_name("others")
    passthrough = [
        F.col("`" + name.replace("`", "``") + "`")
        for name in docs.columns
        if name not in visible
    ]
    result = step(docs.select(*visible, F.struct(*passthrough).alias(struct_col)))
    return result.select(
        *(
            name if name in visible else F.col(struct_col)[name].alias(name)
            for name in docs.columns
        )
    )


def sample_texts(docs: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample about `size` rows, independently of partitioning, and return their distinct non-null `text` values."""
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(max(docs.count(), 1))
    )
    return (
        docs.where((hash_bucket < size) & F.col("text").isNotNull())
        .select("text")
        .distinct()
    )
