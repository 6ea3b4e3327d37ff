"""Repair conversation structure using the minimum-cost edit scripts from `itinera.llm.turn_edits`.

A typical conversation is aggregated into one row, so its texts are shuffled only once, and only one symbol per message
is sent to Python. A long conversation is never aggregated into one row. Its n messages are sorted across the cluster
and split into sections of about sqrt(n) messages, with checkpoints at the boundaries. Only the boundary cost vectors
and states are collected in a single task; each section is then processed independently.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from itinera.functions.literals import arrow_schema
from itinera.llm import turn_edits
from itinera.operators.blocks import nullable_schema_ddl
from itinera.operators.joins import lookup
from itinera.operators.ranking import with_sequence_number
from itinera.sources.scratch import staged

# Conversations above either limit (message count, text bytes) are repaired in sections. The result is the same.
LONG_MESSAGES, LONG_BYTES = 4096, 2**24

COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_SORT_COLUMNS = ("turn", "role", "text")
_ROLE_INITIAL_SQL = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"
_SYMBOL_SQL = rf"""CASE
    WHEN NOT text RLIKE r'[^\x20\x09-\x0D]' THEN 'b'
    WHEN is_repeat THEN 'd'
    WHEN right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM text), 1) IN ('.', '!', '?') THEN {_ROLE_INITIAL_SQL}
    ELSE upper({_ROLE_INITIAL_SQL}) END"""
_COLLECT_MESSAGES_SQL = f"sort_array(collect_list(struct(turn, role, text, is_repeat, {_SYMBOL_SQL} AS symbol))) AS given"
_EDIT_SCRIPT_SCHEMA = (
    "cost bigint, audit string, steps array<struct<source: int, role: string>>"
)


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Edit each conversation's (conv_id, turn, role, text) rows into an optional system turn and complete exchanges.

    Returns one row per `section` of a conversation (most conversations have `sections` = 1), with:

    - `messages`: the repaired (turn, role, text) structs; inserted messages have empty text and a null turn;
    - `audit`: one letter per edit (Keep, Rerole, Delete, Insert), and `cost`: the total cost of the edits;
    - defect counts: missing turn numbers (`gaps`), invalid role transitions between adjacent rows (`illegal`), and,
      in order of precedence, rows that are `blank`, a `duplicate` of an earlier role and text, or `truncated`
      (not ending in `.`, `!` or `?`).

    Rows are ordered by turn (nulls first), then by role and text; a repeated row counts as a duplicate. Roles are
    identified by their first letter. A null role or text is treated as empty, and rows with a null id form one
    conversation. Ties between equal-cost scripts go to the audit that sorts first. Texts are never truncated, extra
    columns are ignored, and empty input returns no rows. `messages` is scanned more than once.
    """
    coalesce_exprs = (f"coalesce({name}, '') AS {name}" for name in ("role", "text"))
    rows = messages.selectExpr(
        "struct(conv_id) AS key", "bigint(turn) AS turn", *coalesce_exprs
    )
    sizes = rows.groupBy("key").agg(
        F.count("*").alias("size"), F.sum(F.octet_length("text")).alias("bytes")
    )
    long_conversations = staged(
        sizes.where(f"size > {LONG_MESSAGES} OR bytes > {LONG_BYTES}").drop("bytes")
    )
    if long_conversations.isEmpty():
        return _repair_sections(_as_single_section(rows))
    # Give each row a unique id so that any number of identical rows can be distributed across tasks.
    rows = staged(rows.withColumn("number", F.monotonically_increasing_id()))
    short_df, long_df = (
        lookup(rows, long_conversations, "key", "number", how)
        for how in ("left_anti", "inner")
    )
    return _repair_sections(_as_single_section(short_df)).union(
        _repair_sections(_with_borders(_sections(long_df)))
    )


def build_repair_report(sections: DataFrame) -> DataFrame:
    """Return one row per conversation: `COUNT_COLUMNS`, the full `audit`, and `repaired_sha256` of `role:text` lines.

    Partial SHA-256 digests cannot be merged, so the sections of a long conversation are streamed through one task.
    """
    lines_sql = (
        r"array_join(transform(messages, m -> concat(m.role, ':', m.text)), '\n')"
    )
    unsplit_df = sections.where("sections = 1")
    unsplit_df = unsplit_df.selectExpr(
        "conv_id", *COUNT_COLUMNS, "audit", f"sha2({lines_sql}, 256) AS repaired_sha256"
    )
    schema = arrow_schema(nullable_schema_ddl(unsplit_df))

    def merge_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, conv_sections in groupby(rows, itemgetter("conv_id")):
            totals, audits, digest, separator = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                hashlib.sha256(),
                "",
            )
            for section in conv_sections:
                totals = {name: total + section[name] for name, total in totals.items()}
                audits.append(section["audit"])
                if section["lines"]:
                    digest.update((separator + section["lines"]).encode())
                    separator = "\n"
            report = {
                "conv_id": conv_id,
                **totals,
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([report], schema)

    split_df = sections.where("sections > 1").selectExpr(
        "conv_id", "section", *COUNT_COLUMNS, "audit", f"{lines_sql} AS lines"
    )
    sorted_df = split_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section"
    )
    return unsplit_df.union(
        sorted_df.mapInArrow(merge_sections, nullable_schema_ddl(unsplit_df))
    )


def _as_single_section(rows: DataFrame) -> DataFrame:
    """Aggregate each conversation into a single section."""
    is_duplicate = (
        F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn"))
        > 1
    )
    grouped = (
        rows.repartition("key")
        .withColumn("is_repeat", is_duplicate)
        .groupBy("key")
        .agg(F.expr(_COLLECT_MESSAGES_SQL))
    )
    boundary_exprs = (
        f"{turn_edits.EMPTY} AS state",
        "CAST(NULL AS array<bigint>) AS costs_after",
    )
    previous_row_exprs = "bigint(NULL) AS turn_before", "string(NULL) AS role_before"
    return grouped.selectExpr(
        "*", "0 AS section", "1 AS sections", *boundary_exprs, *previous_row_exprs
    )


def _sections(rows: DataFrame) -> DataFrame:
    numbered = staged(
        with_sequence_number(rows, ["key", *_SORT_COLUMNS, "number"], "place")
    )
    first_occurrences = numbered.groupBy("key", "role", F.sha2("text", 256)).agg(
        F.min("place").alias("place")
    )
    offsets = staged(numbered.groupBy("key").agg(F.min("place").alias("start")))
    first_occurrences = first_occurrences.selectExpr("place", "true AS is_new")
    sectioned = (
        lookup(numbered, offsets, "key", "place")
        .join(first_occurrences, "place", "left")
        .selectExpr(
            "*",
            "is_new IS NULL AS is_repeat",
            "int((place - start) div ceil(sqrt(size))) AS section",
            "int((size - 1) div ceil(sqrt(size))) + 1 AS sections",
        )
    )
    return staged(
        sectioned.groupBy("key", "section", "sections").agg(
            F.expr(_COLLECT_MESSAGES_SQL)
        )
    )


def _with_borders(sections: DataFrame) -> DataFrame:
    """Add each section's `costs_after`, its entry `state` under the optimal script, and the preceding turn and role."""

    @F.udf("array<array<bigint>>", useArrow=True)
    def transition_costs(symbols: str) -> list:
        return turn_edits.crossing_costs(symbols)

    @F.udf("array<array<bigint>>", useArrow=True)
    def boundary_costs(cost_matrices: list) -> list:
        suffix_costs = list(
            accumulate(
                cost_matrices[:0:-1],
                turn_edits.costs_across,
                initial=turn_edits.FINAL_COSTS,
            )
        )
        return [*suffix_costs[:0:-1], None]

    @F.udf("array<int>", useArrow=True)
    def exit_states(symbols: str, costs_after: list | None) -> list:
        return [
            turn_edits.cheapest_script(symbols, state, costs_after)[-1].state
            for state in turn_edits.STATES
        ]

    @F.udf("array<int>", useArrow=True)
    def entry_states(transitions: list) -> list:
        return list(
            accumulate(
                transitions[:-1],
                lambda state, transition: transition[state],
                initial=turn_edits.EMPTY,
            )
        )

    def scan_sections(
        df: DataFrame, scan_udf: Callable[[str], Column], output_col: str
    ) -> DataFrame:
        grouped = df.groupBy("key").agg(
            F.expr("sort_array(collect_list(struct(section, value))).value AS values")
        )
        return grouped.select(
            "key", F.posexplode(scan_udf("values")).alias("section", output_col)
        )

    keys = ["key", "section"]
    last_row_sql = "element_at(given, -1)"
    last_row_exprs = (
        f"{last_row_sql}.turn AS turn_before",
        f"left({last_row_sql}.role, 1) AS role_before",
    )
    summaries = staged(
        sections.selectExpr(
            *keys, "array_join(given.symbol, '') AS symbols", *last_row_exprs
        )
    )
    costs = staged(
        scan_sections(
            summaries.withColumn("value", transition_costs("symbols")),
            boundary_costs,
            "costs_after",
        )
    )
    exits = summaries.join(costs, keys).withColumn(
        "value", exit_states("symbols", "costs_after")
    )
    previous = summaries.drop("symbols").withColumn("section", F.col("section") + 1)
    return sections.join(
        scan_sections(exits, entry_states, "state")
        .join(costs, keys)
        .join(previous, keys, "left"),
        keys,
    )


def _repair_sections(sections: DataFrame) -> DataFrame:
    script_type = pa.struct(arrow_schema(_EDIT_SCRIPT_SCHEMA))

    @F.arrow_udf(_EDIT_SCRIPT_SCHEMA)
    def compute_edit_scripts(
        symbols: pa.Array, states: pa.Array, costs_after: pa.Array
    ) -> pa.Array:
        args = (column.to_pylist() for column in (symbols, states, costs_after))
        return pa.array(
            [
                _summarise_edit_script(script)
                for script in map(turn_edits.cheapest_script, *args)
            ],
            script_type,
        )

    def sum_adjacent_sql(field: str, pair_sql: str) -> str:
        previous = (
            f"slice(concat(array({field}_before), given.{field}), 1, size(given))"
        )
        return f"aggregate(zip_with({previous}, given.{field}, (x, y) -> {pair_sql}), 0L, (sum, n) -> sum + nvl(n, 0))"

    defect_patterns = {"blank": "b", "duplicate": "d", "truncated": "[A-Z]"}
    source = "get(given, step.source)"
    fields = f"'turn', {source}.turn, 'role', coalesce(step.role, {source}.role), 'text', coalesce({source}.text, '')"
    with_symbols = sections.withColumn("symbols", F.array_join("given.symbol", ""))
    return with_symbols.withColumn(
        "script", compute_edit_scripts("symbols", "state", "costs_after")
    ).selectExpr(
        "key.conv_id",
        "section",
        "sections",
        f"{sum_adjacent_sql('turn', 'greatest(try_subtract(y, x) - 1, 0)')} AS gaps",
        *(
            f"bigint(regexp_count(symbols, '{pattern}')) AS {name}"
            for name, pattern in defect_patterns.items()
        ),
        sum_adjacent_sql(
            "role", "int(concat(left(x, 1), left(y, 1)) NOT IN ('su', 'ua', 'au'))"
        )
        + " AS illegal",
        "script.cost",
        "script.audit",
        f"transform(script.steps, step -> named_struct({fields})) AS messages",
    )


def _summarise_edit_script(script: list[turn_edits.Edit]) -> dict:
    """Return the script's total cost, its audit string, and the source row and new role of each output message."""
    steps, row_index = [], 0
    for letter, _, _, role in script:
        if letter != "D":
            steps.append({"source": None if letter == "I" else row_index, "role": role})
        row_index += letter != "I"
    return {
        "cost": sum(edit.cost for edit in script),
        "audit": "".join(edit.letter for edit in script),
        "steps": steps,
    }
