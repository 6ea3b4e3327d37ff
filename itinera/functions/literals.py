"""Convert Python values to Spark literals and small DataFrames."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from itinera.functions.cells import quoted


def word_array(words: Iterable[str]) -> str:
    """Return SQL for a constant, non-empty array of strings without spaces, parsed as one literal regardless of size."""
    return f"split({quoted(' '.join(words))}, ' ')"


def long_array(values: Iterable[int]) -> str:
    """Return SQL for a constant, non-empty `array<bigint>`."""
    return f"CAST({word_array(str(int(value)) for value in values)} AS array<bigint>)"


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_small_df(spark: SparkSession, columns: Mapping[str, Any]) -> DataFrame:
    """Create a single-partition DataFrame from small in-memory arrays, such as model parameters."""
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


def create_single_row_df(
    spark: SparkSession, values: Iterable[object], schema: str
) -> DataFrame:
    """Create a single-row DataFrame from `values` and a DDL schema string."""
    field_values = zip(arrow_schema(schema), values, strict=True)
    return create_small_df(
        spark,
        {field.name: pa.array([value], field.type) for field, value in field_values},
    )
