"""Candidate pair generation for lines that share a leader, using only Spark SQL.

A *block* contains the lines of all buckets with the same leader. Each line's edit distance to the leader lies between
`low` and `high`, and by the triangle inequality the difference between two such distances is a lower bound on the
distance between the lines. Only *outliers* (`is_stray`), lines outside the leader's component, still need to search for
matches. Lines with the same component and length are pruned together, so pairs within a component are never generated.

Pairs that pass every bound need an exact edit distance. An outlier just beyond the threshold of a large component is
compared with many of its lines.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.llm.line_segments import allowed_edits

# A block gets one extra task per this many outliers, capped at the session's number of shuffle partitions.
OUTLIERS_PER_TASK = 1024

_COMPARISON_COLUMNS = (
    "component",
    "is_stray",
    "length",
    "low",
    "high",
    "plain",
    "turn",
)


def open_pairs(
    queries: DataFrame, blocks: DataFrame, max_edit_ratio: Fraction
) -> DataFrame:
    """Return (a, b, edits) for each line in `queries` and each possible match from another component in its block.

    `blocks` is a materialised table (leader, strays, line, turn, component, is_stray, length, low, high, plain), where
    `strays` is the block's outlier count. `queries` is a subset of the outliers. A pair of outliers is generated from
    the one with the earlier `turn`. When both lines have their text in `plain`, the edit distance is checked in the
    join, so dissimilar pairs produce no rows.
    """
    max_tasks = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tasks = f"least(strays div {OUTLIERS_PER_TASK} + 1, {max_tasks})"
    other_cols = [f"{name} AS other_{name}" for name in _COMPARISON_COLUMNS]
    max_edits = allowed_edits("greatest(length, other_length)", max_edit_ratio)
    in_bounds = f"greatest(1, abs(length - other_length), low - other_high, other_low - high) <= {max_edits}"
    is_eligible = (
        "component <> other_component AND (NOT other_is_stray OR turn <= other_turn)"
    )
    is_candidate = f"IF({is_eligible} AND {in_bounds}, coalesce(levenshtein(plain, other_plain, {max_edits}), 0), -1) >= 0"

    groups = blocks.groupBy("leader", "strays", "component", "is_stray", "length")
    aggs = (
        "min(low) AS low",
        "max(high) AS high",
        "max(turn) AS turn",
        "IF(count(*) = 1, min(plain), NULL) AS plain",
    )
    groups = groups.agg(*map(F.expr, aggs))
    groups = groups.selectExpr(
        "leader", *other_cols, f"explode(sequence(0L, {n_tasks} - 1)) AS task"
    )
    queries = queries.selectExpr(
        "leader",
        "line",
        *_COMPARISON_COLUMNS,
        f"pmod(xxhash64(line), {n_tasks}) AS task",
    )
    candidate_groups = queries.join(groups.hint("merge"), ["leader", "task"]).where(
        is_candidate
    )

    members = blocks.selectExpr("leader", "line AS other", *other_cols).hint("merge")
    join_keys = ["leader", "other_component", "other_is_stray", "other_length"]
    pairs = (
        candidate_groups.select("line", *_COMPARISON_COLUMNS, *join_keys)
        .join(members, join_keys)
        .where(is_candidate)
    )
    return pairs.selectExpr(
        "least(line, other) AS a", "greatest(line, other) AS b", f"{max_edits} AS edits"
    ).distinct()
