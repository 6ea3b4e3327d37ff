"""Deterministic sampling that depends only on a seed and row ids, not on row order, partitioning or retries."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.operators.ranking import with_sequence_number

SEED = 42


def uniform(key: str, seed: int) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) by hashing `seed` and the `key` column."""
    return F.expr(f"shiftrightunsigned(xxhash64({int(seed)}L, `{key}`), 11) / {2**53}D")


def exact_samples(
    df: DataFrame, key: str, sizes: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Sample exactly `sample_size` rows without replacement for each of `sizes`, or all rows if there are fewer.

    Each sample is a prefix of the same random ordering of the unique `key`, so the samples are nested. A pre-filter
    limits the sort to slightly more rows than the largest sample; its fraction is doubled if too few rows pass.
    """
    total_rows = df.count()
    target_rows = min(max(sizes), total_rows)
    fraction = (target_rows + 6 * math.sqrt(target_rows) + 20) / max(total_rows, 1)
    while True:
        candidates_df = df.withColumn("_draw", uniform(key, seed)).where(
            F.col("_draw") < fraction
        )
        ranked_df = with_sequence_number(candidates_df, ["_draw", key], "_place")
        if fraction >= 1 or ranked_df.count() >= target_rows:
            break
        fraction *= 2
    exploded_df = ranked_df.select(
        F.explode(F.lit(list(sizes))).alias("sample_size"), "*"
    )
    return exploded_df.where("_place <= sample_size").drop("_draw", "_place")
