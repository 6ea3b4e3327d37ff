"""Data quality checks. Parquet does not enforce constraints, so these queries report what a database would reject."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itinera.functions import cells
from itinera.layouts import TRIP, Layout
from itinera.operators.joins import union_all
from itinera.operators.travel.agencies import agency_conflicts
from itinera.operators.travel.records import PROCESS_ID
from itinera.operators.travel.tables import TravelTables
from itinera.schema import TABLES, Table


def profile_columns(extract_df: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per column with its total, missing, placeholder and distinct counts and its maximum length."""
    is_placeholder = f"value IN ({cells.quoted(cells.UNKNOWN_PLACE)}, {cells.quoted(cells.UNKNOWN_AGENCY)})"
    # Add a zero-count row per column so that every column is reported even when the extract is empty.
    zero_counts_df = extract_df.sparkSession.range(
        0, len(layout.names), 1, 1
    ).selectExpr("int(id)", "string(NULL)", "0")
    value_counts_df = (
        extract_df.selectExpr(
            f"posexplode(array({', '.join(layout.names)})) AS (position, value)",
            "1 AS cells",
        )
        .union(zero_counts_df)
        .groupBy("position", "value")
        .agg(F.sum("cells").alias("cells"))
        .withColumn("value", F.expr(cells.text("value")))
    )
    metric_exprs = (
        "sum(cells) AS row_count",
        "sum(IF(value IS NULL, cells, 0)) AS missing_count",
        f"sum(IF({is_placeholder}, cells, 0)) AS placeholder_count",
        "count(value) AS distinct_count",
        "max(length(value)) AS max_length",
    )
    name_expr = f"array({cells.quoted_list(layout.names)})[position] AS column_name"
    profile_df = value_counts_df.groupBy("position").agg(*map(F.expr, metric_exprs))
    return profile_df.selectExpr(
        f"'{layout.table}' AS table_name", name_expr, "* EXCEPT (position)"
    )


def broken_cells(extract_df: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per cell that fails validation, with the rule it violates."""
    stack_args = ", ".join(
        f"'{field.name}', {field.broken_rule}" for field in layout.checked_fields
    )
    unpivot_expr = (
        f"stack({len(layout.checked_fields)}, {stack_args}) AS (column_name, rule)"
    )
    invalid_df = extract_df.where(f"NOT {layout.is_sound}")
    return invalid_df.selectExpr(
        f"'{layout.table}' AS table_name", "row_id", unpivot_expr
    ).where("rule IS NOT NULL")


def contested_keys(extracts: Mapping[Layout, DataFrame]) -> DataFrame:
    """Return duplicate process ids and conflicting agency codes in the extracts, before the load deduplicates them."""
    process_counts_df = (
        extracts[TRIP]
        .selectExpr(f"{PROCESS_ID} AS key_value")
        .dropna()
        .groupBy("key_value")
        .count()
    )
    duplicates_df = process_counts_df.where("count > 1").selectExpr(
        "'viagem' AS table_name", "key_value", "count AS copies"
    )
    return duplicates_df.unionByName(agency_conflicts(extracts))


def findings(tables: TravelTables, table_defs: Sequence[Table]) -> DataFrame:
    """Return one (table_name, column_name, rule, checked, violations) row per constraint in `table_defs`."""
    domain_results = [
        domain_findings(tables[table.name], table) for table in table_defs
    ]
    return union_all(
        [
            *domain_results,
            unique_findings(tables, table_defs),
            foreign_key_findings(tables, table_defs),
        ]
    )


def domain_findings(df: DataFrame, table: Table) -> DataFrame:
    """Check not-null, enum and length constraints in a single pass, without shuffling the rows."""
    rules = {}
    for column in table.attributes:
        if column.required:
            rules[column.name, "not_null"] = (
                f"{column.name} IS NULL AND NOT {column.null_excused}"
            )
        if column.members:
            rules[column.name, "enum"] = (
                f"{column.name} NOT IN ({cells.quoted_list(column.members)})"
            )
        if column.max_length:
            rules[column.name, "length"] = (
                f"length({column.name}) > {column.max_length}"
            )
    counts_sql = ", ".join(f"count_if({predicate})" for predicate in rules.values())
    stack_args = ", ".join(
        f"{cells.quoted_list(rule)}, checked, counts[{i}]"
        for i, rule in enumerate(rules)
    )
    return df.selectExpr(
        "count(*) AS checked", f"array({counts_sql}) AS counts"
    ).selectExpr(
        f"'{table.name}' AS table_name",
        f"stack({len(rules)}, {stack_args}) AS (column_name, rule, checked, violations)",
    )


def unique_findings(tables: TravelTables, table_defs: Sequence[Table]) -> DataFrame:
    """Check primary and unique keys. Each occurrence of a value after the first counts as a violation."""
    constraints = [
        _KeyConstraint(table.name, column.name)
        for table in table_defs
        for column in table.attributes
        if column.unique
    ]
    count_dfs = [
        _repeats(values_df, dtype)
        for dtype, values_df in _key_values(tables, constraints).items()
    ]
    return _aggregate_by_constraint(
        tables[table_defs[0].name].sparkSession, count_dfs, constraints, "unique"
    )


def foreign_key_findings(
    tables: TravelTables, table_defs: Sequence[Table]
) -> DataFrame:
    """Check foreign keys between the tables in `table_defs`. Null keys are skipped; each orphan row is a violation.

    Keys are aggregated before the join to avoid skew: a hot key is reduced to a single row.
    """
    table_names = [table.name for table in table_defs]
    foreign_keys = [
        _KeyConstraint(t.name, key.name, key.target)
        for t in table_defs
        for key in t.foreign_keys
        if key.target in table_names
    ]
    parent_keys = [
        _KeyConstraint(name, TABLES[name].key, name)
        for name in dict.fromkeys(key.target for key in foreign_keys)
    ]
    parents_by_type = {
        dtype: values_df.hint("merge")
        for dtype, values_df in _value_counts(tables, parent_keys).items()
    }
    count_dfs = [
        child_df.join(
            parents_by_type[dtype].selectExpr("target", "value", "true AS found"),
            ["target", "value"],
            "left",
        ).withColumn("violations", F.expr("IF(found, 0, checked)"))
        for dtype, child_df in _value_counts(tables, foreign_keys).items()
    ]
    return _aggregate_by_constraint(
        tables[table_names[0]].sparkSession, count_dfs, foreign_keys, "foreign_key"
    )


class _KeyConstraint(NamedTuple):
    table: str
    column: str
    target: str = ""


def _repeats(values_df: DataFrame, dtype: str) -> DataFrame:
    """Return (position, checked, violations) per group of `_key_values`. Integers shuffle as 64-bit bitmaps."""
    group_key, bit_offset = (
        ("shiftright(value, 6)", "int(value & 63)")
        if dtype in ("int", "bigint")
        else ("value", "0")
    )
    violations = F.expr(
        f"count(*) - bit_count(bit_or(shiftleft(1L, {bit_offset}))) AS violations"
    )
    return values_df.groupBy("position", F.expr(group_key)).agg(
        F.count("*").alias("checked"), violations
    )


def _value_counts(
    tables: TravelTables, constraints: Sequence[_KeyConstraint]
) -> dict[str, DataFrame]:
    """Count rows per key value as (position, target, value, checked). Keys of the same data type share one shuffle."""
    return {
        dtype: values_df.groupBy("position", "target", "value").agg(
            F.count("*").alias("checked")
        )
        for dtype, values_df in _key_values(tables, constraints).items()
    }


def _key_values(
    tables: TravelTables, constraints: Sequence[_KeyConstraint]
) -> dict[str, DataFrame]:
    """Unpivot the non-null key values into one (position, target, value) DataFrame per data type."""
    stack_args_by_type = defaultdict(lambda: defaultdict(list))
    for position, key in enumerate(constraints):
        dtype = dict(tables[key.table].dtypes)[key.column]
        stack_args_by_type[dtype][key.table].append(
            f"{position}, '{key.target}', {key.column}"
        )

    def unpivot_keys(table_name: str, stack_args: list[str]) -> DataFrame:
        return tables[table_name].selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (position, target, value)"
        )

    return {
        dtype: union_all(unpivot_keys(*entry) for entry in args_by_table.items()).where(
            "value IS NOT NULL"
        )
        for dtype, args_by_table in stack_args_by_type.items()
    }


def _aggregate_by_constraint(
    spark: SparkSession,
    count_dfs: list[DataFrame],
    constraints: Sequence[_KeyConstraint],
    rule: str,
) -> DataFrame:
    """Sum the (position, checked, violations) counts per constraint, including constraints with no rows."""
    zero_counts_df = spark.range(0, len(constraints), 1, 1).selectExpr(
        "int(id) AS position", "0L AS checked", "0L AS violations"
    )
    return (
        union_all(
            [zero_counts_df, *(df.select(zero_counts_df.columns) for df in count_dfs)]
        )
        .groupBy("position")
        .agg(F.sum("checked").alias("checked"), F.sum("violations").alias("violations"))
        .selectExpr(
            f"array({cells.quoted_list(key.table for key in constraints)})[position] AS table_name",
            f"array({cells.quoted_list(key.column for key in constraints)})[position] AS column_name",
            f"'{rule}' AS rule",
            "checked",
            "violations",
        )
    )
