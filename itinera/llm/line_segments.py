"""Finding every pair of lines that may be within an edit distance, with SQL alone.

The longer line of a pair is cut into more segments than it is allowed edits. An edit spoils at most one of them, so
the spare ones stand unchanged in the other line, close to their own place (Li et al., 2011). No similar pair is missed.

Segments are short, so unrelated lines of like length share some by chance, and the time grows with the square of the
number of such lines. These meetings are counted where they arise and are never shuffled.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.llm.arrays import bounded_slices
from itinera.operators.joins import union_all
from itinera.session import run_concurrently
from itinera.sources.scratch import staged

# A pass broadcasts about this many segments, and each of its tasks seeks them in about this many characters.
SEGMENTS_PER_PASS = 2**20
CHARACTERS_PER_TASK = 2**19
MAX_CONCURRENT_PASSES = 2

_MAX_WIDTH = 8


class _Pass(NamedTuple):
    """The lines within two lengths that have segments of one width, or one of several equal shares of them."""

    width: int
    shortest: int
    longest: int
    edits: int
    tasks: int
    share: int
    shares: int


def allowed_edits(length: str, allowance: Fraction) -> str:
    """SQL for the most edits between similar lines, the longer of which has this length."""
    return f"int({length} * {allowance.numerator}L div {allowance.denominator})"


def segment_candidates(texts: DataFrame, allowance: Fraction) -> DataFrame:
    """(line, component, other, length, hits): a line may be similar to those of this length in the `other` component.

    `texts` is a stored table (line, plain, length, component). A component's lines of one length pool their segments,
    so a crowd of near copies costs little more than a few lines. `hits` counts the segments that were met.
    """
    sized = texts.withColumn("edits", F.expr(allowed_edits("length", allowance)))
    # Up to three spare segments, since unrelated lines seldom share that many.
    width = f"int(greatest(1, least(length div (edits + least(1 + edits div 4, 3)), {_MAX_WIDTH})))"
    sized = sized.withColumn("width", F.expr(width))
    found = [
        texts.selectExpr(
            "line", "component", "component AS other", "length", "0L AS hits"
        ).limit(0)
    ]

    def search(part: _Pass) -> DataFrame:
        return staged(
            _match_segments(_pieces(texts, part), _segments(sized, part), part.width)
        )

    for parts in batched(_passes(sized), MAX_CONCURRENT_PASSES):
        found += run_concurrently(
            texts.sparkSession, [partial(search, part) for part in parts]
        )
    return staged(union_all(found))


def _passes(sized: DataFrame) -> Iterator[_Pass]:
    sizes = sorted(
        sized.groupBy("width", "length", "edits")
        .agg(F.sum("length").alias("characters"))
        .collect()
    )
    for width, rows in groupby(
        (row for row in sizes if row.edits), lambda row: row.width
    ):
        rows = list(rows)
        segments = np.array([row.characters // width for row in rows])
        for some in bounded_slices(segments, SEGMENTS_PER_PASS):
            first, last = rows[some.start], rows[some.stop - 1]
            sought_in = sum(
                row.characters
                for row in sizes
                if first.length - first.edits <= row.length <= last.length
            )
            tasks = sought_in // CHARACTERS_PER_TASK + 1
            shares = -(-int(segments[some].sum()) // SEGMENTS_PER_PASS)
            for share in range(shares):
                yield _Pass(
                    width, first.length, last.length, last.edits, tasks, share, shares
                )


def _segment_key(start: str, zone: str, width: int) -> str:
    return f"xxhash64(substr(wide, 4 * {start} + 1, {4 * width}), int({zone})) AS key"


def _with_fixed_width_text(lines: DataFrame) -> DataFrame:
    """Add `wide`, the text with four bytes to a character, in which any place is reached without a scan."""
    return lines.withColumn("wide", F.encode("plain", "UTF-32"))


def _segments(sized: DataFrame, part: _Pass) -> DataFrame:
    """The segments of a pass, keyed by their text and their zone of `edits` characters within the line."""
    lines = sized.where(
        f"width = {part.width} AND length BETWEEN {part.shortest} AND {part.longest}"
    )
    lines = _with_fixed_width_text(
        lines.where(f"pmod(line, {part.shares}) = {part.share}").repartition("line")
    )
    numbered = lines.selectExpr(
        "*",
        f"explode(sequence(0, int(length(wide) div {4 * part.width}) - 1)) AS number",
    )
    key = _segment_key(
        f"number * {part.width}", f"number * {part.width} div {part.edits}", part.width
    )
    segments = numbered.selectExpr(
        key, "component AS other", "length", "edits", "number"
    )
    return segments.distinct().sortWithinPartitions("key")


def _pieces(texts: DataFrame, part: _Pass) -> DataFrame:
    """All pieces as wide as a segment from the lines of fitting length, once for each zone they may have come from."""
    lines = texts.where(
        f"length BETWEEN {max(part.shortest - part.edits, part.width)} AND {part.longest}"
    )
    lines = _with_fixed_width_text(lines.repartition(part.tasks, "line"))
    first = f"zone * {part.edits}"
    last = f"((zone + 1) * {part.edits} - 1)"
    back = f"least({last} div {part.width}, {part.edits}, ({part.edits + part.longest} - length) div 2)"
    forth = f"least({last} div {part.width}, ({part.edits} - greatest({part.shortest} - length, 0)) div 2)"
    bounds = (
        f"greatest({first} - {back}, 0) AS low",
        f"least({last} + {forth}, length - {part.width}) AS high",
    )
    zones = lines.selectExpr(
        "*", f"explode(sequence(0, length(wide) div {4 * part.edits} + 1)) AS zone"
    )
    places = (
        zones.selectExpr("*", *bounds)
        .where("low <= high")
        .selectExpr("*", "explode(sequence(low, high)) AS at")
    )
    return places.selectExpr(
        _segment_key("at", "zone", part.width),
        "line",
        "component",
        "length AS shorter",
        "at",
    )


def _match_segments(pieces: DataFrame, segments: DataFrame, width: int) -> DataFrame:
    """The candidates that meet as many segments as are spare.

    That many unchanged segments have no more edits than segments on either side, which bounds how far they can move.
    """
    before = f"abs(at - number * {width})"
    after = f"abs(at - number * {width} + length - shorter)"
    placed = f"{before} + {after} <= edits AND {before} <= number AND ({after} + number + 1) * {width} <= length"
    ordered = "IF(shorter = length, component < other, shorter < length AND component <> other)"
    met = pieces.join(F.broadcast(segments), "key").where(f"{placed} AND {ordered}")
    counted = met.groupBy("line", "component", "other", "length", "edits").agg(
        F.count("*").alias("hits")
    )
    return counted.where(f"hits >= length div {width} - edits").drop("edits")
