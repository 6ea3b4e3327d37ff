"""Register warehouse tables in the Spark catalog and keep them in sync with every commit.

Each is an external table whose partitions point to the warehouse's current directories. No data is copied, Spark has
the partitioning and bucketing metadata, and dropping a table deletes no files.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

from itinera.functions.cells import quoted
from itinera.sources.partitioning import PARTITION_COLUMN

if TYPE_CHECKING:
    from itinera.sources.warehouse import Snapshot

# Key of the warehouse marker that stores the `database` and its `tables` in dependency order.
CATALOG_MARKER = "catalog"


def identifier(*parts: str) -> str:
    """Build a multipart SQL identifier, quoting and escaping each part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def register_table(
    snapshot: Snapshot, database: str, name: str, defaults: Mapping[str, str]
) -> None:
    """Create or replace an external table. It has no partitions until the warehouse's next commit.

    `defaults` maps column names to SQL expressions. Rows inserted through plain SQL use these defaults and are written
    to a separate null partition, which the warehouse neither reads nor deletes.
    """
    spark, table, (_, bucket_by, num_buckets) = (
        snapshot.spark,
        identifier(database, name),
        snapshot.partitioning(name),
    )
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{table} is not an external table, so replacing it could delete data"
        )
    columns = ", ".join(
        f"{identifier(field.name)} {field.dataType.simpleString()}"
        + (f" DEFAULT {defaults[field.name]}" if field.name in defaults else "")
        for field in snapshot.schema(name)
    )
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"""CREATE TABLE {table} ({columns}, {PARTITION_COLUMN} bigint) USING parquet PARTITIONED BY ({PARTITION_COLUMN})
        {f"CLUSTERED BY ({bucket_by}) SORTED BY ({bucket_by}) INTO {num_buckets} BUCKETS" if num_buckets else ""}
        LOCATION {quoted(f"{snapshot.root}/{name}/inserted-{snapshot.version}")}
        TBLPROPERTIES ('warehouse' = {quoted(snapshot.root)})"""
    )


def follow(get_snapshot: Callable[..., Snapshot], backwards: bool = False) -> None:
    """Sync a warehouse's registered tables to its latest commit.

    `get_snapshot` returns the latest snapshot, or an earlier one when given a version.

    The catalog is updated one partition at a time. To preserve referential integrity for readers, tables are synced in
    dependency order, or in reverse (`backwards`) after deletes. If a sync is interrupted, the next call completes it.
    """
    latest = get_snapshot()
    if CATALOG_MARKER not in latest.marks:
        return
    database = latest.marks[CATALOG_MARKER]["database"]
    names = latest.marks[CATALOG_MARKER]["tables"]
    for name in reversed(names) if backwards else names:
        table = identifier(database, name)
        properties = _properties(latest.spark, table)
        if properties.get("warehouse") == latest.root:
            synced_locations = (
                get_snapshot(int(properties["commit"])).folders(name)
                if "commit" in properties
                else {}
            )
            if synced_locations != latest.folders(name):
                _update_partition_locations(latest, name, table, synced_locations)


def _properties(spark: SparkSession, table: str) -> dict[str, str]:
    return (
        dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
        if spark.catalog.tableExists(table)
        else {}
    )


def _update_partition_locations(
    snapshot: Snapshot, name: str, table: str, synced_locations: Mapping[str, str]
) -> None:
    sql = snapshot.spark.sql
    locations = snapshot.folders(name)
    values = (
        row[0].removeprefix(f"{PARTITION_COLUMN}=")
        for row in sql(f"SHOW PARTITIONS {table}").collect()
    )
    existing = {value for value in values if value.lstrip("-").isdigit()}
    specs = {
        part: f"PARTITION ({PARTITION_COLUMN} = '{part}')"
        for part in existing | locations.keys()
    }
    if to_add := [
        f"{specs[part]} LOCATION {quoted(locations[part])}"
        for part in locations.keys() - existing
    ]:
        sql(f"ALTER TABLE {table} ADD {' '.join(to_add)}")
    for moved_part in (
        part
        for part in existing & locations.keys()
        if locations[part] != synced_locations.get(part)
    ):
        sql(
            f"ALTER TABLE {table} {specs[moved_part]} SET LOCATION {quoted(locations[moved_part])}"
        )
    if to_drop := [specs[part] for part in existing - locations.keys()]:
        sql(f"ALTER TABLE {table} DROP {', '.join(to_drop)}")
    if snapshot.partitioning(name).by is None:
        # Size statistics let Spark choose a broadcast join for a small table before shuffling the large side.
        sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS NOSCAN")
    sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('commit' = '{snapshot.version}')")
