"""Vectors deduplicated into weighted points.

Boilerplate text gives a large fraction of documents the same vector. Every algorithm processes each distinct vector
once, weighted by its row count, so a group of duplicates becomes one row instead of causing data skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itinera.operators.blocks import Block, batch_to_block
from itinera.operators.joins import JoinSpec, lookup_all
from itinera.operators.sampling import uniform
from itinera.operators.sizing import repartition_if_small
from itinera.sources.scratch import checkpointed

# A 128-bit hash used as the join key instead of the 400-byte vector.
VECTOR_FINGERPRINT = (
    "named_struct('a', xxhash64(vector), 'b', xxhash64(1, vector)) AS _twins"
)


def filter_valid_vectors(df: DataFrame, dimensions: int = 50) -> DataFrame:
    """Return the rows whose `vector` has exactly `dimensions` values, all finite and non-null."""
    # NaN sorts above infinity, and `array_contains` is null for an array that contains a null.
    is_finite = "array_max(vector) < double('inf') AND NOT array_contains(vector, double('-inf'))"
    return df.where(f"size(vector) = {dimensions} AND {is_finite}")


@dataclass(frozen=True)
class Points:
    """The deduplicated vectors of `rows`. `count` is the number of distinct vectors and `weight` the total row count.

    `rows` has a unique `doc_id` and a `vector`. `distinct` is checkpointed and has `vector`, `weight` and `id`,
    the smallest `doc_id` among the duplicates.
    """

    rows: DataFrame
    distinct: DataFrame
    count: int
    weight: int

    @classmethod
    def of(cls, rows: DataFrame, *group_columns: str) -> "Points":
        """Deduplicate `rows` by `vector` and any `group_columns`."""
        return cls.of_groups(
            rows, rows.selectExpr("*", "doc_id AS id", "1L AS weight"), *group_columns
        )

    @classmethod
    def of_groups(
        cls, rows: DataFrame, groups: DataFrame, *group_columns: str
    ) -> "Points":
        """Like `of`, but deduplicate partially aggregated (id, vector, weight) `groups` without scanning `rows`."""
        deduplicated = groups.groupBy(*group_columns, "vector").agg(
            F.expr("min(id) AS id"), F.expr("sum(weight) AS weight")
        )
        distinct = checkpointed(repartition_if_small(deduplicated, "id"))
        return cls(
            rows,
            distinct,
            *distinct.selectExpr("count(*)", "coalesce(sum(weight), 0)").first(),
        )

    def label_rows(self, labels: DataFrame, label_bytes: int = 16) -> DataFrame:
        """Left join `rows` to `labels`, which is keyed by point `id` and adds about `label_bytes` per row."""
        labels_by_vector = (
            self.distinct.selectExpr("id", VECTOR_FINGERPRINT)
            .join(labels.hint("merge"), "id")
            .drop("id")
        )
        join_spec = JoinSpec(
            labels_by_vector, ["_twins"], size=self.count * (16 + label_bytes)
        )
        return lookup_all(
            self.rows.selectExpr("*", VECTOR_FINGERPRINT), [join_spec], ["doc_id"]
        ).drop("_twins")

    def balanced_chance(self, sample_size: float) -> Column:
        """Return a sampling probability, half weighted and half uniform, for up to `sample_size` expected points."""
        return (
            F.col("weight") * (sample_size / 2 / self.weight)
            + sample_size / 2 / self.count
        )


def bernoulli_sample(points: DataFrame, probability: Column, seed: int) -> DataFrame:
    """Sample each point with its own `probability`, added as `chance`. Dividing weights by it keeps sums unbiased."""
    return points.withColumn("chance", F.least(probability, F.lit(1.0))).where(
        uniform("id", seed) < F.col("chance")
    )


def collect_sample(points: DataFrame, probability: Column, seed: int) -> Block | None:
    """Collect a `bernoulli_sample` sorted by `id`. The probabilities must sum to a constant independent of the data."""
    sample = bernoulli_sample(points, probability, seed).toArrow().sort_by("id")
    return batch_to_block(sample) if len(sample) else None
