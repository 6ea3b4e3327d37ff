"""SQL builders for regex matches and their offsets, which Spark's built-in functions do not provide.

Offsets are zero-based code point positions with exclusive ends. Everything is computed per row, so there is no shuffle.
"""

import re

# Prefix scans run in blocks because every step of `aggregate` copies the array it appends to.
_SCAN_BLOCK_SIZE = 128

EMPTY_SPANS_SQL = (
    "CAST(array() AS array<struct<start: int, end: int, kind: string, score: double>>)"
)


def let(name: str, value: str, body: str) -> str:
    """Build SQL for `body` with `name` bound to `value`, which is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def pattern_literal(pattern: str) -> str:
    """Quote a regular expression as a SQL string literal."""
    return "r'" + re.sub("'", r"\\x27", pattern) + "'"


def scan(values: str, step: str) -> str:
    """Build SQL for a prefix scan over an array of n ints, giving n + 1 results starting with 0.

    `step` is an expression over the accumulator `so_far` and the element `next`.
    """
    next_result = let("so_far", "element_at(results, -1)", step)
    block = f"slice(scanned, block * {_SCAN_BLOCK_SIZE} + 1, {_SCAN_BLOCK_SIZE})"
    append_result = f"(results, next) -> concat(results, array({next_result}))"
    block_scan = (
        f"aggregate({block}, slice(element_at(done, -1), -1, 1), {append_result})"
    )
    append_block = f"(done, block) -> concat(done, array(slice({block_scan}, 2, {_SCAN_BLOCK_SIZE})))"
    block_indices = f"sequence(0, int(size(scanned) div {_SCAN_BLOCK_SIZE}))"
    return let(
        "scanned",
        values,
        f"flatten(aggregate({block_indices}, array(array(0)), {append_block}))",
    )


def find_regex_spans(kind: str, pattern: str, score: str) -> str:
    """Build SQL for the leftmost, non-overlapping matches in column `text`, as an array of (start, end, kind, score).

    `score` is an expression over `found` (the match) and `before` and `after` (the text up to the neighbouring
    matches). Matches with a null score are dropped. The pattern must not match the empty string.
    """
    literal = pattern_literal(pattern)
    end_offsets = scan(
        "transform(hits, (found, place) -> length(gaps[place]) + length(found))",
        "so_far + next",
    )
    score_expr = let(
        "before", "gaps[place]", let("after", "gaps[place + 1]", f"double({score})")
    )
    bounds = "'start', ends[place + 1] - length(found), 'end', ends[place + 1]"
    span = f"named_struct({bounds}, 'kind', '{kind}', 'score', {score_expr})"
    valid_spans = f"filter(transform(hits, (found, place) -> {span}), span -> span['score'] IS NOT NULL)"
    spans_expr = let(
        "gaps", f"split(text, {literal}, -1)", let("ends", end_offsets, valid_spans)
    )
    return let(
        "hits",
        f"regexp_extract_all(text, {literal}, 0)",
        f"IF(size(hits) > 0, {spans_expr}, {EMPTY_SPANS_SQL})",
    )


def redact_spans(spans: str) -> str:
    """Build SQL that replaces each of the sorted `spans` in column `text` with `<KIND>`.

    Overlapping spans produce a single placeholder.
    """
    running_max_end = scan(
        f"transform({spans}, span -> span['end'])", "greatest(so_far, next)"
    )
    gap = "array_join(slice(characters, reach[place] + 1, span['start'] - reach[place]), '')"
    fragment = f"IF(span['start'] < reach[place], '', concat({gap}, '<', upper(span['kind']), '>'))"
    tail = (
        "array_join(slice(characters, element_at(reach, -1) + 1, size(characters)), '')"
    )
    redacted_text = f"concat(array_join(transform({spans}, (span, place) -> {fragment}), ''), {tail})"
    return f"IF(size({spans}) > 0, {let('characters', "split(text, '')", let('reach', running_max_end, redacted_text))}, text)"
