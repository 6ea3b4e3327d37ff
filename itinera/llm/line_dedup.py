"""Removing lines that recur, exactly or nearly, anywhere in a corpus, with SQL alone.

A line is normalised to its lower-cased words. Two lines are linked if they are similar by edit distance, and of each
connected group the first occurrence stays.

Candidates come from the SimHash fingerprints of `line_hashes`. Two that differ in fewer places than they have blocks
agree on a whole block, by the pigeonhole principle, so lines are joined on each block and no further limit is put on
their distance. Every line is first compared with its bucket's leader, which links a crowd of near copies in linear time.
All other pairs of the bucket are then measured too, unless they are in one group already or `line_crowds` proves them
too far apart. So similar lines that share a block always end in one group, however full the bucket is.
"""

import sys
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.llm.documents import with_lookup
from itinera.llm.line_crowds import open_pairs
from itinera.llm.line_hashes import (
    SIMHASH_BLOCKS,
    LINE_KEY_COLUMNS,
    hashed_lines,
    normalise_lines,
    raw_lines,
    version_key,
)
from itinera.llm.line_segments import allowed_edits, segment_candidates
from itinera.llm.matches import let
from itinera.operators.components import star_components
from itinera.operators.joins import JoinSpec, lookup, lookup_all, split_by_keys
from itinera.sources.scratch import staged

MIN_SIMILARITY = 0.85

# Neither of these changes a result. In a bucket of so many lines, distances from the leader are measured twice as far,
# which rules out more pairs. And with each turn, so many times more of a crowd's strays have sought their partners.
FULL_BUCKET, TURN_GROWTH = 6, 64

# Two lines are aligned at pieces of this many characters. Texts up to the second length are measured outright.
_ANCHOR_CHARACTERS, _SHORT = 24, 96

# From this length on, a second alignment costs little against the exact measure that it may spare.
_LONG_LINE_LENGTH = 1024

# Where a line's text is sought: a hash of its document's id, followed by the low bits of its number.
_LINE_BITS = 20
_DOC_HASH_SQL = f"shiftright(xxhash64(bigint(doc_id)), {_LINE_BITS})"
_SOURCE_KEY_SQL = (
    f"shiftleft({_DOC_HASH_SQL}, {_LINE_BITS}) + line_no % {2**_LINE_BITS}"
)


def repeated_lines(
    docs: DataFrame, min_similarity: float = MIN_SIMILARITY, exact: bool = False
) -> DataFrame:
    """(doc_id, version, line_no, first_doc_id, first_line_no) for every line that is not the first of its group.

    Lines are numbered from 0, and the first is that with the smallest id and number. Similarity is one less the edit
    distance of the normalised lines over the longer one's length. Every link is verified, but the fingerprints miss a
    few: mostly very short lines, and lines with typos in many words. `exact` finds these too, in a time that grows
    with the square of the number of lines of like length.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1")
    allowance = 1 - Fraction(min_similarity).limit_denominator(10**6)
    hashed = _stored_fingerprints(hashed_lines(docs))
    occurrences = hashed.where("band = 0").select("line", *LINE_KEY_COLUMNS)
    groups = _similar_groups(_suspects(hashed), docs, allowance)
    if exact:
        groups = _completed_groups(groups, _texts(raw_lines(docs)), allowance)

    copied = (
        occurrences.groupBy("line")
        .count()
        .where("count > 1")
        .selectExpr("line", "line AS component")
    )
    members = groups.selectExpr(
        "explode(array(line, component)) AS line", "component"
    ).union(copied)
    recurring = staged(
        members.groupBy("line").agg(F.min("component").alias("component")),
        dictionaries=False,
    )
    likely = split_by_keys(occurrences, recurring, "line")[0]
    placed = lookup_all(
        likely, [JoinSpec(recurring, ["line"], "inner")], LINE_KEY_COLUMNS, occurrences
    ).drop("line")
    placed = staged(placed, dictionaries=False).select(
        "component", F.struct(*LINE_KEY_COLUMNS).alias("place")
    )
    firsts = staged(
        placed.groupBy("component").agg(F.min("place").alias("first")),
        dictionaries=False,
    )
    later = lookup(placed, firsts, "component", "place", "inner").where(
        "place <> first"
    )
    return later.selectExpr(
        "place.*", "first.doc_id AS first_doc_id", "first.line_no AS first_line_no"
    )


def drop_repeated_lines(
    docs: DataFrame, min_similarity: float = MIN_SIMILARITY, exact: bool = False
) -> DataFrame:
    """Take the `repeated_lines` out of `text`, and add their number as `n_removed`.

    Lines end at line feeds. Those without a letter or digit always stay, and a text that loses all its lines is empty.
    A null text stays null, and a row without an id takes no part and is unchanged. Rows with the same id and text are
    one document, so they keep the same lines. Lines of any length are compared whole; two that are close in few places
    take time in the square of their length. `docs` is read several times, so it should be a stored table.
    """
    repeated = repeated_lines(docs, min_similarity, exact)
    gone = F.sort_array(F.collect_set("line_no")).alias("gone")
    numbers = (
        repeated.groupBy("doc_id", "version")
        .agg(gone)
        .selectExpr("struct(doc_id, version) AS key", "gone")
    )
    marked, found = with_lookup(docs, version_key(), numbers)
    between = "(low, high) -> slice(lines, low + 2, high - low - 1)"
    kept = f"zip_with(concat(array(-1), {found}.gone), concat({found}.gone, array(size(lines))), {between})"
    text = let("lines", r"split(text, '\n')", rf"concat_ws('\n', flatten({kept}))")
    removed = f"bigint(coalesce(array_size({found}.gone), 0))"
    changes = {"text": f"IF({found} IS NULL, text, {text})", "n_removed": removed}
    return marked.withColumns(
        {name: F.expr(value) for name, value in changes.items()}
    ).drop(found)


def without_common_ends(left: str, right: str, body: str) -> str:
    """SQL for `body`, in which `x` and `y` are two lines less their common start and end, and so as far apart."""

    def common(end: str, most: str) -> str:
        wider = "n + (1 << bit)"
        step = f"IF({wider} <= {most} AND {end}({left}, {wider}) = {end}({right}, {wider}), {wider}, n)"
        return f"aggregate(sequence(int(log2({most} + 1)), 0), 0, (n, bit) -> {step})"

    for name, line in (("x", left), ("y", right)):
        body = let(
            name, f"substr({line}, head + 1, length({line}) - head - tail)", body
        )
    body = let(
        "head",
        common("left", "shorter"),
        let("tail", common("right", "shorter - head"), body),
    )
    return let("shorter", f"least(length({left}), length({right}))", body)


def anchored_edits(left: str, right: str, drift: str) -> str:
    """SQL for the cost of one way to edit a line into another: keep the pieces found in both, and edit the gaps.

    A piece is sought beyond its expected place by `drift` bytes, or by as many as the gap before it has. The cost
    bounds the edit distance from above, and so spares most near copies the quadratic, exact measure.
    """
    gap = "walk['gap']"
    at = "walk['at']"
    cost = "walk['cost']"

    def state(*values: str) -> str:
        return "named_struct('gap', {}, 'at', {}, 'cost', {})".format(*values)

    def bridged(other: str) -> str:
        # Both sides of a long gap are cut into equally many short shares, which are edited one by one.
        def share(side: str) -> str:
            start, end = (
                f"int({number} * length({side}) div shares)"
                for number in ("n", "(n + 1)")
            )
            return f"substr({side}, {start} + 1, {end} - {start})"

        step = f"(spent, n) -> spent + levenshtein({share(gap)}, {share('facing')})"
        shared = f"aggregate(sequence(0L, shares - 1), 0, {step})"
        shares = f"greatest(length({gap}), length(facing)) div {_SHORT} + 1"
        edits = let(
            "shares", shares, f"IF(shares > 2, {shared}, levenshtein({gap}, facing))"
        )
        return f"{cost} + {let('facing', other, edits)}"

    # The other line is read as bytes, in which any place is reached without a scan.
    beyond = f"greatest({drift}, octet_length({gap}))"
    ahead = f"string(substr(bytes, {at}, octet_length({gap}) + octet_length(piece) + {beyond}))"
    here = f"string(substr(bytes, {at}, octet_length(piece)))"
    in_step = state("''", f"{at} + octet_length(piece)", f"{cost} + length({gap})")
    found = state(
        "''", f"{at} + octet_length(skipped) + octet_length(piece)", bridged("skipped")
    )
    found = let("skipped", f"substring_index({ahead}, piece, 1)", found)
    missed = state(f"concat({gap}, piece)", at, cost)
    step = f"IF({here} = piece, {in_step}, IF(contains({ahead}, piece), {found}, {missed}))"
    pieces = f"regexp_extract_all({left}, '(?s).{{1,{_ANCHOR_CHARACTERS}}}', 0)"
    start = state("''", "1", "0")
    end = bridged(f"string(substr(bytes, {at}))")
    return let(
        "bytes",
        f"binary({right})",
        f"aggregate({pieces}, {start}, (walk, piece) -> {step}, walk -> {end})",
    )


def most_edits(left: str, right: str, edits: str) -> str:
    """SQL for an upper bound on the edit distance of two lines, which is lowered only to get it within `edits`.

    Pieces are first sought far ahead, across insertions. In lines that repeat themselves, that mistakes the next repeat
    for an edited piece, so in long lines they are then sought close by.
    """
    is_settled = f"best <= {edits} OR abs(length({left}) - length({right})) > {edits}"
    step = f"(best, drift) -> IF({is_settled}, best, least(best, {anchored_edits(left, right, 'drift')}))"
    drifts = f"IF(octet_length({left}) < {_LONG_LINE_LENGTH}, array(2 * {edits}), array(2 * {edits}, 0))"
    return f"aggregate({drifts}, greatest(length({left}), length({right})), {step})"


def least_edits(left: str, right: str, reach: str) -> str:
    """SQL for a lower bound on the edit distance of two lines, which is at most one more than `reach`.

    Within that many edits, each piece of the shorter line is aligned inside a window of the longer. What it costs there
    beyond deletions adds to the difference in length. This spares most lines that are not similar the exact measure.
    """
    width = f"greatest({reach}, 1)"
    sway = f"int(({reach} - surplus) div 2)"
    # Running ahead in the longer line must be made up for later, out of the edits that are not spent yet.
    start = f"greatest(at - {sway}, 0)"
    end = f"at + {width} + surplus + int(({reach} - cost) div 2)"
    beyond = "IF(contains(around, piece), 0, levenshtein(around, piece) - length(around) + length(piece))"
    beyond = let("around", f"substr(longer, {start} + 1, {end} - {start})", beyond)
    step = f"IF(cost > {reach}, cost, cost + {let('piece', f'substr(briefer, at + 1, {width})', beyond)})"
    total = f"least(aggregate(sequence(0, length(briefer), {width}), surplus, (cost, at) -> {step}), {reach} + 1)"
    total = let("surplus", "length(longer) - length(briefer)", total)
    for name, first, second in (("longer", left, right), ("briefer", right, left)):
        total = let(
            name, f"IF(length({left}) > length({right}), {first}, {second})", total
        )
    return total


def distance_bounds(left: str, right: str, edits: str, reach: str) -> str:
    """SQL for (low, high) around the edit distance of two lines, either both within `edits` or both beyond.

    The cheapest measure that decides is taken. `low` is not raised any further once it exceeds `reach`.
    """

    def between(low: str, high: str) -> str:
        return f"named_struct('low', {low}, 'high', {high})"

    def exactly(distance: str, limit: str, most: str) -> str:
        return let(
            "found",
            distance,
            f"IF(found < 0, {between(f'{limit} + 1', most)}, {between('found', 'found')})",
        )

    bounds = exactly(
        without_common_ends(left, right, f"levenshtein(x, y, {edits})"), edits, "upper"
    )
    when_far = between("lower", "upper")
    when_near = between(f"abs(length({left}) - length({right}))", "upper")
    bounds = let(
        "lower",
        least_edits(left, right, reach),
        f"IF(lower > {edits}, {when_far}, {bounds})",
    )
    bounds = let(
        "upper",
        most_edits(left, right, edits),
        f"IF(upper <= {edits}, {when_near}, {bounds})",
    )
    outright = exactly(
        f"levenshtein({left}, {right}, {reach})",
        reach,
        f"greatest(length({left}), length({right}))",
    )
    return f"IF(octet_length({left}) < {_SHORT}, {outright}, {bounds})"


def is_within_edit_distance(left: str, right: str, edits: str) -> str:
    """SQL for whether two lines are at most `edits` apart. It first tries to show that they are not, as most are."""
    exactly = without_common_ends(left, right, f"levenshtein(x, y, {edits})")
    return f"""CASE
        WHEN octet_length({left}) < {_SHORT} THEN levenshtein({left}, {right}, {edits}) >= 0
        WHEN {least_edits(left, right, edits)} > {edits} THEN false
        WHEN {most_edits(left, right, edits)} <= {edits} THEN true
        ELSE {exactly} >= 0 END"""


def _stored_fingerprints(hashed: DataFrame) -> DataFrame:
    """`hashed`, computed once. Each block is stored as a column, which is written and read faster than an array."""
    blocks = {f"block_{n}": F.col("simhash")[n] for n in range(SIMHASH_BLOCKS)}
    stored = staged(hashed.withColumns(blocks).drop("simhash"), dictionaries=False)
    return stored.withColumn("simhash", F.array(*blocks)).drop(*blocks)


def _suspects(hashed: DataFrame) -> DataFrame:
    """(bucket, line, length, source, weight) for the blocks that a line may share with another.

    `source` names one place of the line. `weight` grows with its copies and with the blocks that it shares.
    """
    entries = hashed.selectExpr("*", "posexplode(simhash) AS (number, block)")
    tags = entries.selectExpr("block", "int(line >> 32) AS tag").groupBy("block")
    shared = tags.agg(F.expr("min(tag) <> max(tag) AS is_shared")).where("is_shared")
    likely = split_by_keys(entries, shared, "block")[0]
    measures = (
        f"min({_SOURCE_KEY_SQL}) AS source",
        "count(*) AS weight",
        "bit_or(1 << number) AS marks",
    )
    lines = staged(
        likely.groupBy("line", "length", "simhash").agg(*map(F.expr, measures)),
        dictionaries=False,
    )
    blocks = lines.selectExpr("*", "posexplode(simhash) AS (number, block)").where(
        "getbit(marks, number) = 1"
    )
    return blocks.selectExpr(
        "xxhash64(number, block) AS bucket", "line", "length", "source", "weight"
    )


def _similar_groups(
    suspects: DataFrame, docs: DataFrame, allowance: Fraction
) -> DataFrame:
    """(line, component) for all lines linked within a crowd but the smallest of each group, which names it."""
    followers = _with_leaders(suspects, allowance)
    texts = _texts(
        _lookup_source_lines(
            followers.selectExpr("explode(array(source, leader.source)) AS source"),
            docs,
        )
    )
    crowds = _measured_from_leaders(followers, texts)
    groups = star_components(
        crowds.where("high <= edits").select("line", "leader")
    ).toDF("line", "component")
    return _settled_groups(groups, crowds.drop("edits"), texts, allowance)


def _with_leaders(suspects: DataFrame, allowance: Fraction) -> DataFrame:
    """Every line with each `leader` of its buckets, the `edits` allowed them, and their fullest bucket's `size`.

    The heaviest line leads, since that is likely to be the original from which the others were made. Two lines that
    are alone in a bucket, and whose lengths already differ by too much, are settled.
    """
    heaviest = (
        F.max(F.struct("weight", "line", "length", "source"))
        .dropFields("weight")
        .alias("leader")
    )
    buckets = suspects.groupBy("bucket").agg(F.count("*").alias("size"), heaviest)
    buckets = staged(buckets.where("size > 1"), dictionaries=False)
    met = lookup(suspects, buckets, "bucket", "line", "inner").where(
        "line <> leader.line"
    )
    met = met.groupBy("leader", "line", "length", "source").agg(
        F.max("size").alias("size")
    )
    met = met.withColumn(
        "edits", F.expr(allowed_edits("greatest(length, leader.length)", allowance))
    )
    return staged(met.where("size > 2 OR abs(length - leader.length) <= edits"))


def _measured_from_leaders(followers: DataFrame, texts: DataFrame) -> DataFrame:
    """(leader, line, length, edits, low, high) with bounds on the distance, and a short line's text as `plain`."""
    pairs = followers.selectExpr(
        "leader.line AS a", "line AS b", "length", "edits", "size"
    )
    bounds = distance_bounds(
        "text_a", "text_b", "edits", f"IF(size < {FULL_BUCKET}, edits, 2 * edits)"
    )
    kept = (
        "a AS leader",
        "b AS line",
        "length",
        "edits",
        f"IF(length < {_SHORT}, text_b, NULL) AS plain",
    )
    return staged(
        _with_texts(pairs, texts).selectExpr(*kept, f"inline(array({bounds}))")
    )


def _settled_groups(
    groups: DataFrame, crowds: DataFrame, texts: DataFrame, allowance: Fraction
) -> DataFrame:
    """`groups`, joined by all links within `crowds`.

    Strays seek their partners in ever larger turns until all have sought. If many are near copies of each other, the
    first turn unites them, and they are not compared again.
    """

    def placed(rows: DataFrame) -> DataFrame:
        named = _map_lines_to_groups(rows, groups, "component", "home")
        return staged(named.withColumn("is_stray", F.expr("component <> home")))

    crowds = placed(crowds.selectExpr("*", "line AS component", "leader AS home"))
    counts = crowds.groupBy("leader").agg(
        F.count("*").alias("size"), F.count_if("is_stray").alias("strays")
    )
    unsettled = staged(counts.where("size > 1 AND strays > 0").drop("size"))
    most = unsettled.agg(F.max("strays")).first()[0]
    sought = 0
    if most is None:
        return groups
    crowds = lookup(crowds, unsettled, "leader", "line", "inner").withColumn(
        "turn", F.pmod("line", "strays")
    )
    while sought < most:
        crowds = (
            placed(crowds.where(f"strays > {sought}")) if sought else staged(crowds)
        )
        first = sought
        sought = max(sought, 1) * TURN_GROWTH
        seekers = crowds.where(f"is_stray AND turn BETWEEN {first} AND {sought - 1}")
        links = staged(
            _verify_pairs(staged(open_pairs(seekers, crowds, allowance)), texts)
        )
        if not links.isEmpty():
            groups = _merge_groups_by_links(groups, links)
    return groups


def _completed_groups(
    groups: DataFrame, texts: DataFrame, allowance: Fraction
) -> DataFrame:
    """`groups`, joined by all links between `texts`. A line tries its likeliest partner first, which settles most."""

    def joined(
        known: DataFrame, candidates: DataFrame, partners: DataFrame
    ) -> DataFrame:
        met = lookup_all(
            candidates, [JoinSpec(partners, ["other", "length"], "inner")], ["line"]
        )
        pairs = staged(
            met.selectExpr(
                "line AS a", "b", f"{allowed_edits('length', allowance)} AS edits"
            )
        )
        if pairs.isEmpty():
            return known
        return _merge_groups_by_links(known, staged(_verify_pairs(pairs, texts)))

    texts = _map_lines_to_groups(
        texts.selectExpr("*", "length(plain) AS length", "line AS component"),
        groups,
        "component",
    )
    texts = staged(texts.sortWithinPartitions("length"))
    found = segment_candidates(texts, allowance)
    members = texts.selectExpr("component AS other", "length", "line AS b")
    likeliest = (
        found.groupBy("line")
        .agg(F.expr("max(struct(hits, other, length)) AS best"))
        .select("line", "best.*")
    )
    groups = joined(
        groups, likeliest, members.groupBy("other", "length").agg(F.min("b").alias("b"))
    )
    found = _map_lines_to_groups(
        found.withColumn("partner", F.col("other")), groups, "component", "partner"
    )
    return joined(groups, staged(found.where("component <> partner")), members)


def _merge_groups_by_links(groups: DataFrame, links: DataFrame) -> DataFrame:
    """`groups`, joined by stored `links`. A group enters the graph as one node, however many lines it has."""
    between = _map_lines_to_groups(
        links.selectExpr("a", "b", "xxhash64(a, b) AS line"), groups, "a", "b"
    )
    merged = star_components(between.select("a", "b")).toDF("line", "component")
    return staged(_map_lines_to_groups(groups, merged, "component").union(merged))


def _map_lines_to_groups(
    rows: DataFrame, groups: DataFrame, *columns: str
) -> DataFrame:
    """`rows`, with the lines in `columns` replaced by the names of their groups."""
    named = lookup_all(
        rows,
        [
            JoinSpec(groups.toDF(column, f"new_{column}"), [column])
            for column in columns
        ],
        ["line"],
    )
    return named.withColumns(
        {column: F.coalesce(f"new_{column}", column) for column in columns}
    ).select(rows.columns)


def _lookup_source_lines(sources: DataFrame, docs: DataFrame) -> DataFrame:
    """The lines that `sources` name, and a few others. Hardly any document without such a line is split."""
    named = sources.selectExpr(f"shiftright(source, {_LINE_BITS}) AS document")
    likely = split_by_keys(
        docs.selectExpr("doc_id", "text", f"{_DOC_HASH_SQL} AS document"),
        named,
        "document",
    )[0]
    return split_by_keys(
        raw_lines(likely).selectExpr("raw", f"{_SOURCE_KEY_SQL} AS source"),
        sources,
        "source",
    )[0]


def _texts(lines: DataFrame) -> DataFrame:
    return staged(
        normalise_lines(lines.select("raw"))
        .distinct()
        .selectExpr("xxhash64(plain) AS line", "plain")
    )


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add `text_a` and `text_b` to stored `pairs`. Hardly any other texts are shuffled, and none is broadcast."""

    def link(end: str) -> JoinSpec:
        named = split_by_keys(
            texts.selectExpr(f"line AS {end}", f"plain AS text_{end}"), pairs, end
        )[0]
        return JoinSpec(named, [end], "inner", size=sys.maxsize)

    return lookup_all(pairs, [link("a"), link("b")], ["a", "b"])


def _verify_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    verdict = f"explode(array({is_within_edit_distance('text_a', 'text_b', 'edits')})) AS is_similar"
    return (
        _with_texts(pairs, texts)
        .selectExpr("a", "b", verdict)
        .where("is_similar")
        .select("a", "b")
    )
