"""Table writes and lookups: surrogate ids, defaults, type casts, secondary indexes and optional write-time rules."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from itinera.functions.cells import UNKNOWN_PLACE
from itinera.functions.money import at_least_zero
from itinera.operators.joins import sparse_lookup
from itinera.operators.ranking import with_sequence_number
from itinera.operators.sizing import with_size_stats
from itinera.operators.travel.arrangement import Arrangement
from itinera.schema import LOAD_TIME, PAYMENTS, PLACES, TICKETS, TRIPS, Table
from itinera.sources.partitioning import range_partitioning
from itinera.sources.warehouse import Transaction, Snapshot

# Warehouse metadata key listing the tables that have write-time rules enabled.
WRITE_RULES_METADATA_KEY = "write_rules"


def _null_if_unknown(name: str) -> Column:
    return F.nullif(name, F.lit(UNKNOWN_PLACE))


# Per-column cleansing rules: clamp negative amounts to 0 and replace "no information" in place columns with null.
WRITE_RULES: dict[str, dict[str, Callable[[str], Column]]] = {
    TICKETS.name: {"valor": at_least_zero, "taxa_servico": at_least_zero},
    PAYMENTS.name: {"valor": at_least_zero},
    PLACES.name: {
        "cidade": _null_if_unknown,
        "estado": _null_if_unknown,
        "pais": _null_if_unknown,
    },
}


def with_defaults(df: DataFrame, table: Table, loaded_at: datetime) -> DataFrame:
    """Conform `df` to the table schema. Missing columns get their default; explicit nulls are preserved."""
    input_columns = set(df.columns)

    def get_column_or_default(name: str, default: str) -> str:
        if name in input_columns:
            return name
        return (
            f"'{loaded_at:%Y-%m-%d %H:%M:%S.%f}'" if default == LOAD_TIME else default
        )

    return df.selectExpr(
        *(
            f"CAST({get_column_or_default(attr.name, attr.default)} AS {attr.type}) AS {attr.name}"
            for attr in table.attributes
        )
    )


def breaks_write_rules(table: Table) -> Column:
    """Return a predicate matching the rows that the table's write-time rules would modify."""
    return reduce(
        or_,
        (
            ~rule(name).eqNullSafe(F.col(name))
            for name, rule in WRITE_RULES[table.name].items()
        ),
    )


def with_write_rules(df: DataFrame, table: Table) -> DataFrame:
    """Apply the table's write-time rules, if any, and set `changed` on the modified rows."""
    if table.name not in WRITE_RULES:
        return df
    is_changed = (
        breaks_write_rules(table) | F.col("changed")
        if "changed" in df.columns
        else breaks_write_rules(table)
    )
    cleaned_columns = {
        name: rule(name) for name, rule in WRITE_RULES[table.name].items()
    }
    return df.withColumns({**cleaned_columns, "changed": is_changed})


def get_active_write_rules(
    snapshot: Snapshot, table: Table
) -> dict[str, Callable[[str], Column]]:
    """Return the table's write-time rules if they are enabled in this warehouse, otherwise an empty dict."""
    return (
        WRITE_RULES[table.name]
        if table.name in snapshot.marks.get(WRITE_RULES_METADATA_KEY, ())
        else {}
    )


def prepare_for_write(
    txn: Transaction, table: Table, df: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Conform `df` to the table schema and apply any enabled write-time rules."""
    conformed_df = with_defaults(df, table, loaded_at or datetime.now())
    return (
        with_write_rules(conformed_df, table)
        if get_active_write_rules(txn, table)
        else conformed_df
    )


def create(txn: Transaction, table: Table) -> None:
    """Create the empty table and its secondary index (`table.directory`) if the table does not exist."""
    if table.name in txn.tables:
        return
    schema = StructType.fromDDL(table.ddl)
    arrangement = Arrangement.of(txn)
    if table.found_by:
        index_schema = StructType([schema[table.found_by], schema[table.trip_key]])
        txn.create(
            table.directory,
            index_schema,
            range_partitioning(table.found_by, arrangement.range_size),
        )
    txn.create(table.name, schema, arrangement.partitioning(table))


def insert(
    txn: Transaction,
    table: Table,
    df: DataFrame,
    loaded_at: datetime | None = None,
    gathered: bool = False,
) -> None:
    """Append rows to the table and its secondary index. For `gathered`, see `Partitioning.write`."""
    create(txn, table)
    was_empty = not txn.paths(table.name)
    prepared_df = prepare_for_write(txn, table, df, loaded_at)
    txn.append(table.name, prepared_df, gathered=gathered)
    if table.found_by:
        txn.append(table.directory, txn.read(table.name) if was_empty else prepared_df)


def update(txn: Transaction, table: Table, df: DataFrame) -> None:
    """Upsert full rows by primary key. An update must not move a row to a different trip."""
    txn.upsert(table.name, prepare_for_write(txn, table, df), [table.key])


def find(snapshot: Snapshot, table: Table, keys_df: DataFrame) -> DataFrame:
    """Inner join the stored rows to `keys_df` on the table's `found_by` column. The keys must be distinct.

    Reads only the secondary index ranges that cover the keys, then only the table partitions that the index points to.
    """
    keys_df = with_size_stats(keys_df)
    index_matches_df = sparse_lookup(
        snapshot.read(table.directory, keys_df),
        keys_df.select(table.found_by),
        table.found_by,
        "inner",
    )
    return sparse_lookup(
        snapshot.read(table.name, index_matches_df), keys_df, table.found_by, "inner"
    )


def with_new_ids(
    txn: Transaction, table: Table, df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Assign each row an `id` in `order_by` order, starting above the table's id high watermark."""
    arrangement = Arrangement.of(txn)
    high_watermark = get_id_high_watermark(txn, table)
    numbered_df = with_sequence_number(
        df,
        order_by,
        "id",
        (arrangement.trip_number(high_watermark) if table is TRIPS else high_watermark)
        + 1,
    )
    if table is TRIPS:
        numbered_df = numbered_df.withColumn(
            "id", F.expr(arrangement.trip_id("id", "data_inicio"))
        )
    reserve_ids(txn, table, numbered_df)
    return numbered_df


def get_id_high_watermark(txn: Transaction, table: Table) -> int:
    """Return the largest id the table has ever held. It is computed once, then tracked in commit metadata."""
    watermark_key = _id_watermark_key(table)
    if watermark_key not in txn.marks:
        txn.marks[watermark_key] = _get_max_id(txn.read(table.name))
    return txn.marks[watermark_key]


def reserve_ids(txn: Transaction, table: Table, df: DataFrame) -> None:
    """Advance the high watermark so that the ids in `df` are never reused."""
    txn.marks[_id_watermark_key(table)] = max(
        get_id_high_watermark(txn, table), _get_max_id(df)
    )


def _id_watermark_key(table: Table) -> str:
    return f"last id of {table.name}"


def _get_max_id(df: DataFrame) -> int:
    return df.selectExpr("coalesce(max(bigint(id)), 0)").first()[0]
