"""Split CSV files of any size into records in parallel, even when quoted fields contain newlines.

With `multiLine`, Spark reads each file in a single task, because a task starting mid-file cannot know whether it is
inside quotes. However, a line can only preserve the quote state, toggle it, or reset it to a fixed value. Each file
block therefore computes its state transitions independently, a small block summary table propagates the state across
blocks, and only the lines of multiline records need to be grouped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.functions import csv
from itinera.operators.joins import JoinSpec, lookup, lookup_all
from itinera.operators.ranking import latest_per_key, with_sequence_number
from itinera.sources.scratch import staged

_BLOCK_KEYS = ["file", "block"]
_RUNNING_LINES_WINDOW = (
    "OVER (PARTITION BY file, block ORDER BY line ROWS UNBOUNDED PRECEDING)"
)
_RUNNING_BLOCKS_WINDOW = (
    "OVER (PARTITION BY file ORDER BY block ROWS UNBOUNDED PRECEDING)"
)
_PRECEDING_BLOCKS_WINDOW = "OVER (PARTITION BY file ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

# position = file index (0-based, ordered by name) * LINES_PER_FILE + line number (1-based).
LINES_PER_FILE = 10**12

# Multiline records longer than this are reassembled only if they are known to be well formed.
LONG_RECORD_CHARACTERS = 2**19

# Maximum string length in Spark.
MAX_RECORD_CHARACTERS = 2**30 - 16


def read_records(spark: SparkSession, path: str, field_count: int) -> DataFrame:
    """Read the Latin-1 files at `path` as (position, record, runaway) rows, skipping empty lines and headers.

    A long multiline record that is unterminated or does not have `field_count` fields indicates an unbalanced quote.
    It is not reassembled; each of its lines is returned as a separate row flagged as `runaway`.
    """
    lines = staged(_lines(spark, path))
    positioned_lines = lookup_all(
        lines, [JoinSpec(staged(_blocks(lines)), _BLOCK_KEYS)], ["line"]
    ).selectExpr(
        *_BLOCK_KEYS,
        "text",
        "header",
        "start + line AS position",
        "pmod(coalesce(settled_before, starts_inside) + flips - flip, 2) = 1 AS continues",
        "pmod(coalesce(settled, starts_inside) + flips, 2) = 1 AS stays_open",
    )
    single_lines = positioned_lines.where("NOT continues AND NOT stays_open")
    single_line_records = single_lines.selectExpr(
        "position", "header", "text", "false AS runaway"
    )
    multiline_records = _join_multiline_records(
        positioned_lines.where("continues OR stays_open"), field_count
    )
    records = single_line_records.unionByName(multiline_records).where(
        "position > header"
    )
    record_expr = (
        r"IF(endswith(text, '\r'), left(text, length(text) - 1), text) AS record"
    )
    return records.selectExpr("position", record_expr, "runaway").where(
        "record <> '' OR runaway"
    )


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line with its line number and cumulative quote state within its block.

    State 1 means inside quotes. The state after a line is the parity of `flips` plus the block's initial state or,
    once a line has reset the state, the parity of `flips` plus `settled`.
    """
    raw_lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        # A single task reads each block sequentially, so this ID increases in line order.
        "monotonically_increasing_id() AS line",
        "decode(binary(value), 'ISO-8859-1') AS text",
    )
    opens_quote, keeps_quote_open = (
        csv.ends_inside_quotes("text", starts_inside) for starts_inside in (False, True)
    )
    return (
        raw_lines.selectExpr(
            "*",
            f"int({opens_quote}) AS opens",
            f"int({keeps_quote_open}) AS keeps_open",
        )
        .selectExpr("*", "int(opens > keeps_open) AS flip")
        .selectExpr("*", f"sum(flip) {_RUNNING_LINES_WINDOW} AS flips")
        .selectExpr(
            "*",
            f"last(IF(opens = keeps_open, opens - flips, NULL), true) {_RUNNING_LINES_WINDOW} AS settled",
        )
        .selectExpr(
            "* EXCEPT (line, opens, keeps_open)",
            "lag(settled) OVER (PARTITION BY file, block ORDER BY line) AS settled_before",
            f"count(*) {_RUNNING_LINES_WINDOW} AS line",
        )
    )


def _blocks(lines: DataFrame) -> DataFrame:
    """Return each block's initial quote state (`starts_inside`), position offset (`start`) and `header` position."""
    first_nonempty_line = F.expr(
        r"min(line) FILTER (WHERE text NOT IN ('', '\r')) AS first_text"
    )
    last_lines = staged(
        latest_per_key(lines, _BLOCK_KEYS, "line", first_nonempty_line).drop("text")
    )
    files = with_sequence_number(
        last_lines.select("file").distinct(), ["file"], "file_no", start=0
    )
    return (
        last_lines.join(files, "file")
        .selectExpr(
            "*",
            f"file_no * {LINES_PER_FILE} + sum(line) {_RUNNING_BLOCKS_WINDOW} - line AS start",
            f"sum(flips) {_RUNNING_BLOCKS_WINDOW} - flips AS earlier_flips",
        )
        .selectExpr(
            *_BLOCK_KEYS,
            "start",
            f"min(start + first_text) {_RUNNING_BLOCKS_WINDOW} AS header",
            f"coalesce(last(settled - earlier_flips, true) {_PRECEDING_BLOCKS_WINDOW}, 0) + earlier_flips AS starts_inside",
        )
    )


def _join_multiline_records(fragments: DataFrame, field_count: int) -> DataFrame:
    """Reassemble multiline records from their lines, including records that cross block boundaries."""
    last_start_expr = "max(IF(continues, NULL, position))"
    last_starts = fragments.groupBy(*_BLOCK_KEYS).agg(
        F.expr(f"{last_start_expr} AS last_beginning")
    )
    previous_starts = last_starts.selectExpr(
        *_BLOCK_KEYS, f"max(last_beginning) {_PRECEDING_BLOCKS_WINDOW} AS carried"
    )
    record_key_expr = f"coalesce({last_start_expr} OVER (PARTITION BY file, block ORDER BY position), carried) AS owner"
    requoted_expr = (
        """concat(IF(continues, '"', ''), text, IF(stays_open, '"', '')) AS requoted"""
    )
    keyed_lines = fragments.join(previous_starts, _BLOCK_KEYS).selectExpr(
        "position", "header", "text", "stays_open", record_key_expr, requoted_expr
    )
    keyed_lines = staged(
        keyed_lines.selectExpr(
            "* EXCEPT (requoted)", f"size({csv.fields('requoted')}) - 1 AS separators"
        )
    )
    # A single record can span many blocks, so validate it before collecting any of its lines.
    record_length = "sum(length(text) + 1)"
    is_well_formed = f"NOT bool_and(stays_open) AND sum(separators) = {field_count - 1}"
    is_oversized = F.expr(
        f"{record_length} > IF({is_well_formed}, {MAX_RECORD_CHARACTERS}, {LONG_RECORD_CHARACTERS}) AS runaway"
    )
    oversized_records = staged(
        keyed_lines.groupBy("owner").agg(is_oversized).where("runaway")
    )
    flagged_lines = lookup(keyed_lines, oversized_records, "owner", spread="position")
    record_text = F.expr(
        r"array_join(sort_array(collect_list(struct(position, text))).text, '\n') AS text"
    )
    records = (
        flagged_lines.where("runaway IS NULL")
        .groupBy("owner", "header")
        .agg(record_text)
        .withColumn("runaway", F.lit(False))
    )
    return (
        flagged_lines.where("runaway")
        .select("position", "header", "text", "runaway")
        .union(records)
    )
