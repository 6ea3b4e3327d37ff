"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same Parquet tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect(
        config={"memory_limit": "6GB", "temp_directory": ""}
    ) as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(query, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-11,
                atol=1e-11,
                err_msg=field.name,
            )
        elif not left.equals(right):
            index = next(
                i
                for i, pair in enumerate(zip(left.to_pylist(), right.to_pylist()))
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"
            )
