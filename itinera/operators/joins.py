"""Many-to-one joins that keep partitions balanced when join keys are skewed."""

import math
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import zip_longest

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from itinera.operators.sizing import with_join_hint, is_broadcastable

# Approximate cap on the total number of salts, which are allocated to hot keys in proportion to their row counts.
MAX_SALTS = 1024

# Maximum number of 64-bit words in a Bloom filter (about 8 MB as a broadcast table), regardless of the key count.
FILTER_WORDS = 2**18


@dataclass(frozen=True)
class JoinSpec:
    """A join to a lookup table that is unique on `key`. Key columns must have the same names and types on both sides.

    `size` overrides Spark's estimate of the table size in bytes, for callers that have measured it.
    """

    table: DataFrame
    key: Sequence[str]
    how: str = "left"
    size: int | None = None


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def lookup(
    rows: DataFrame, table: DataFrame, key: str, spread: str | None, how: str = "left"
) -> DataFrame:
    """Join `rows` to one `table` on one column; see `lookup_all`."""
    return lookup_all(rows, [JoinSpec(table, [key], how)], [spread] if spread else [])


def lookup_all(
    rows: DataFrame,
    specs: Sequence[JoinSpec],
    spread: Sequence[str],
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to each lookup table in `specs`. The `spread` columns distinguish rows that share a join key.

    Small tables are broadcast to avoid shuffling `rows`. For larger tables, a single pass detects the hot keys,
    including null. Rows with a hot key get a salt derived from `spread`, so it is deterministic across task retries,
    and only the lookup rows for those keys are replicated to every salt. Struct keys compare null fields as equal.

    Hot key detection runs eagerly. If `rows` is the result of another join, pass its base table as `keys_df`. Without
    `spread`, detection and salting are skipped, leaving adaptive query execution to split skewed partitions.
    """
    broadcast_flags = [is_broadcastable(spec.table, spec.size) for spec in specs]
    shuffle_specs = [
        spec for spec, can_broadcast in zip(specs, broadcast_flags) if not can_broadcast
    ]
    num_salts = min(
        4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )
    hot_keys_per_spec = (
        _hot_keys(rows if keys_df is None else keys_df, shuffle_specs, num_salts)
        if spread
        else []
    )
    for spec, hot_keys in zip_longest(shuffle_specs, hot_keys_per_spec):
        if spread:
            rows = _salted_join(rows, spec, hot_keys, spread)
        else:
            rows = rows.join(spec.table.hint("merge"), list(spec.key), spec.how)
    for spec, can_broadcast in zip(specs, broadcast_flags):
        if can_broadcast:
            rows = rows.join(F.broadcast(spec.table), list(spec.key), spec.how)
    return rows


def lookup_in_ranges(
    rows: DataFrame, table: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Inner join `rows` to a `table` that is unique on `key`, using null-safe equality. Assumes no hot keys.

    The result is range-partitioned by `key`, so writing it in key order needs no second shuffle.
    """
    packed = table.select(*key, F.struct(*table.drop(*key).columns).alias("_offered"))
    combined = rows.unionByName(packed, allowMissingColumns=True).repartitionByRange(
        *key
    )
    joined = combined.withColumn(
        "_found", F.first("_offered", ignorenulls=True).over(Window.partitionBy(*key))
    )
    return joined.where("_offered IS NULL AND _found IS NOT NULL").select(
        *rows.columns, "_found.*"
    )


def without_keys(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` is not in `table`. Assumes `rows` has no hot keys."""
    return rows.join(with_join_hint(table.select(key)), key, "left_anti")


def split_by_keys(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible and definitely absent matches of `key` in `table`.

    Uses a fixed-size blocked Bloom filter. If too many keys saturate it, every row becomes a possible match.
    """
    word_col, bits_col = (f"{name}_{uuid.uuid4().hex}" for name in ("word", "bits"))
    hash_sql = f"xxhash64(`{key}`)"
    word_index = F.expr(f"pmod(shiftright({hash_sql}, 18), {FILTER_WORDS})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = table.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col(word_col), "left")
    might_match = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return probed.where(might_match).drop(word_col, bits_col), probed.where(
        ~might_match
    ).drop(word_col, bits_col)


def sparse_lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Left or inner join wide `rows` to a materialised `table` that matches few of them. Assumes no hot keys.

    Only the rows that may have a match are shuffled. For a left join `rows` is read twice, so it should be a scan.
    """
    if is_broadcastable(table):
        return rows.join(F.broadcast(table), key, how)
    candidates, unmatched = split_by_keys(rows, table, key)
    joined = candidates.join(table.hint("merge"), key, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def _key_hash_sql(spec: JoinSpec) -> str:
    return f"xxhash64({', '.join(f'`{name}`' for name in spec.key)})"


def _hot_keys(
    rows: DataFrame, specs: Sequence[JoinSpec], num_salts: int
) -> list[dict[int, int]]:
    """For each join, map key hash to salt count for the keys that hold more than 1 / `num_salts` of the rows."""
    if not specs:
        return []
    sketches = (
        f"approx_top_k({_key_hash_sql(spec)}, {num_salts}, {2 * MAX_SALTS})"
        for spec in specs
    )
    total, *top_key_counts = rows.selectExpr("count(*)", *sketches).first()
    return [
        {
            key: math.ceil(n * num_salts / total)
            for key, n in counts or ()
            if n * num_salts > total
        }
        for counts in top_key_counts
    ]


def _salted_join(
    rows: DataFrame, spec: JoinSpec, hot_keys: dict[int, int], spread: Sequence[str]
) -> DataFrame:
    for name in spec.key:
        if (
            rows.schema[name].dataType.simpleString()
            != spec.table.schema[name].dataType.simpleString()
        ):
            raise TypeError(
                f"The key {name} must have the same type on both sides of a lookup"
            )
    if not hot_keys:
        # Spark sorts much faster by a single key than by a key and a salt.
        return rows.join(spec.table.hint("merge"), list(spec.key), spec.how)
    map_entries = ", ".join(
        f"{key_hash}L, {num_salts}" for key_hash, num_salts in hot_keys.items()
    )
    salt_count = F.expr(
        f"coalesce(try_element_at(map({map_entries}), {_key_hash_sql(spec)}), 1)"
    )
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread), salt_count).cast("int")
    )
    replicated_table = spec.table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_rows.join(
        replicated_table.hint("merge"), [*spec.key, "_salt"], spec.how
    ).drop("_salt")
