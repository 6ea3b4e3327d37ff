"""Named Parquet tables under a single root directory, with atomic multi-table commits.

Writes are copy-on-write: each modified partition goes to a new directory, and a commit lists the current directories in
a small JSON manifest. An interrupted job therefore applies all of its changes or none, and files are never deleted.
Only one application may write to a warehouse at a time; within it, transactions on different tables may run concurrently.
"""

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from itinera.operators.joins import lookup, split_by_keys
from itinera.operators.sizing import with_join_hint, is_broadcastable
from itinera.sources import catalog
from itinera.sources.partitioning import (
    PARTITION_COLUMN,
    SINGLE_PARTITION,
    Partitioning,
)
from itinera.sources.scratch import cached, new_scratch_path

_COMMIT_LOCK = threading.Lock()


class Snapshot:
    """The tables and the progress markers of restartable jobs as of a single commit."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        self.spark = spark
        self.root = root
        self.version: int = manifest["version"]
        self.tables: dict[str, dict[str, Any]] = manifest["tables"]
        self.marks: dict[str, Any] = manifest["marks"]

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally pruned to the partitions that the rows of `near` map to."""
        if name not in self.tables:
            raise KeyError(
                f"{self.root} has no table {name}, only {sorted(self.tables)}"
            )
        return self._scan(name, self._partitions(name, near))

    def read_partitioned(self, name: str) -> DataFrame:
        """Read a table with its `PARTITION_COLUMN`, so that Spark can apply partition pruning."""
        partition_expr = self.partitioning(name).by
        paths = self.paths(name)
        if not partition_expr or not paths:
            return self.read(name).withColumn(
                PARTITION_COLUMN, F.expr(f"bigint({partition_expr or 0})")
            )
        reader = self.spark.read.schema(
            self.schema(name).add("write", "string").add(PARTITION_COLUMN, "long")
        )
        return (
            reader.option("basePath", f"{self.root}/{name}")
            .parquet(*paths)
            .drop("write")
        )

    def register_views(self) -> None:
        """Register each table as a temporary view with the same name."""
        for name in (
            name for name, metadata in self.tables.items() if "schema" in metadata
        ):
            self.read(name).createOrReplaceTempView(name)

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])

    def partitioning(self, name: str) -> Partitioning:
        return Partitioning(*self.tables[name]["partitioning"])

    def folders(self, name: str) -> dict[str, str]:
        """Map each partition of a table to its directory."""
        return {
            partition: f"{self.root}/{path}"
            for partition, path in self.tables[name]["folders"].items()
        }

    def paths(self, name: str) -> list[str]:
        """Return the data directories of a table or export, for use by external tools."""
        return list(self.folders(name).values())

    def _partitions(self, name: str, near: DataFrame | None) -> set[str]:
        partitions = set(self.tables[name]["folders"])
        partition_expr = self.partitioning(name).by
        if near is None or partition_expr is None or not partitions:
            return partitions
        return partitions & {
            str(row[0])
            for row in self._conformed(name, near)
            .selectExpr(partition_expr)
            .distinct()
            .collect()
        }

    def _scan(self, name: str, partitions: Iterable[str]) -> DataFrame:
        if paths := list(map(self.folders(name).get, sorted(partitions))):
            return self.spark.read.schema(self.schema(name)).parquet(
                *paths, recursiveFileLookup=True
            )
        return self._conformed(name, self.spark.range(0).select())

    def _conformed(self, name: str, df: DataFrame) -> DataFrame:
        """Cast `df` to the table's schema, filling missing columns with nulls."""
        quoted_columns = {column: f"`{column}`" for column in df.columns}
        column_types = {
            field.name: field.dataType.simpleString() for field in self.schema(name)
        }
        return df.selectExpr(
            *(
                f"CAST({quoted_columns.get(c, 'NULL')} AS {dtype}) AS `{c}`"
                for c, dtype in column_types.items()
            )
        )


class Transaction(Snapshot):
    """A set of uncommitted changes. It reads its own writes, and different tables may be written concurrently.

    Set `cascades` when the transaction performs a cascading delete; see `catalog.follow`.
    """

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        super().__init__(spark, root, deepcopy(manifest))
        self.cascades = False
        self._base = manifest

    def create(
        self,
        name: str,
        schema: StructType,
        partitioning: Partitioning = SINGLE_PARTITION,
    ) -> None:
        """Create an empty table if it does not already exist."""
        self.tables.setdefault(
            name,
            {
                "schema": schema.jsonValue(),
                "partitioning": list(partitioning),
                "folders": {},
            },
        )

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with `df`, stored as a single partition."""
        self.tables.pop(name, None)
        self.append(name, df)

    def edit(
        self,
        name: str,
        near: DataFrame | None,
        transform: Callable[[DataFrame], DataFrame],
        gathered: bool = False,
    ) -> None:
        """Apply `transform` to the partitions that `near` maps to (all if None) and overwrite them with the result.

        For `gathered`, see `Partitioning.write`.
        """
        affected_partitions = self._partitions(name, near)
        metadata = self.tables[name]
        df = self._conformed(name, transform(self._scan(name, affected_partitions)))
        written_paths = self.partitioning(name).write(
            df, self.root, _new_write_path(name), gathered
        )
        unchanged_paths = {
            partition: path
            for partition, path in metadata["folders"].items()
            if partition not in affected_partitions
        }
        if unchanged_paths.keys() & written_paths.keys():
            raise ValueError(
                f"An edit of {name} moved rows into a partition that it had not read"
            )
        metadata["folders"] = unchanged_paths | written_paths

    def delete(self, name: str, keys_df: DataFrame, key: str, spread: str) -> None:
        """Delete the rows whose `key` appears in the materialized table `keys_df`. For `spread`, see `lookup`.

        Retained rows are rewritten by the same tasks that read them.
        """

        def drop_matching_rows(df: DataFrame) -> DataFrame:
            if is_broadcastable(delete_keys := keys_df.select(key)):
                return df.join(F.broadcast(delete_keys), key, "left_anti")
            candidates, unmatched_df = split_by_keys(df, delete_keys, key)
            false_positives = lookup(candidates, delete_keys, key, spread, "left_anti")
            false_positives = false_positives.withColumn(
                PARTITION_COLUMN, F.expr(self.partitioning(name).by or "0")
            )
            return unmatched_df.unionByName(
                false_positives.hint("rebalance", PARTITION_COLUMN).drop(
                    PARTITION_COLUMN
                )
            )

        self.edit(name, keys_df, drop_matching_rows, True)

    def append(
        self,
        name: str,
        df: DataFrame,
        partitioning: Partitioning = SINGLE_PARTITION,
        gathered: bool = False,
    ) -> None:
        """Append `df` to the table, creating it if needed. Tables that keep growing should be partitioned."""
        self.upsert(name, df, (), partitioning, gathered)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_columns: Sequence[str],
        partitioning: Partitioning = SINGLE_PARTITION,
        gathered: bool = False,
    ) -> None:
        """Upsert `df` on `key_columns`. New and existing rows with the same key must map to the same partition.

        Set `gathered` to skip the shuffle on the table's initial write; see `Partitioning.write`.
        """
        self.create(name, df.schema, partitioning)
        if not self.tables[name]["folders"]:
            return self.edit(name, None, lambda _: df, gathered)
        with cached(self._conformed(name, df)) as source_df:
            source_keys = source_df.select(F.struct(*key_columns).alias("_key"))
            join_condition = F.struct(*key_columns) == F.col("_key")

            def merge(target_df: DataFrame) -> DataFrame:
                return (
                    target_df.join(
                        with_join_hint(source_keys), join_condition, "left_anti"
                    )
                    if key_columns
                    else target_df
                ).union(source_df)

            self.edit(name, source_df, merge)

    def export(self, name: str, write_files: Callable[[str], None]) -> None:
        """Publish files in another format, replacing any previous export. `write_files` receives the output directory."""
        relative_path = _new_write_path(name)
        write_files(f"{self.root}/{relative_path}")
        self.tables[name] = {"folders": {"0": relative_path}}

    def applied_to(self, manifest: dict[str, Any]) -> dict[str, Any]:
        """Return the next version of `manifest` with this transaction applied, raising on a write conflict."""
        next_manifest = {**deepcopy(manifest), "version": manifest["version"] + 1}
        for section, entries in (("tables", self.tables), ("marks", self.marks)):
            for name in (
                name
                for name in entries
                if entries[name] != self._base[section].get(name)
            ):
                if manifest[section].get(name) != self._base[section].get(name):
                    raise RuntimeError(
                        f"Another job changed {name} in {self.root} meanwhile; nothing was committed."
                    )
                next_manifest[section][name] = entries[name]
        return next_manifest


class Warehouse:
    """Versioned tables on any file system Spark can write to. `root` defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._path(root or new_scratch_path(spark, "warehouse"))
        self._files = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        # Qualify relative paths, which the catalog would otherwise resolve against its own directory.
        self.root: str = (
            root_path
            if root_path.isAbsolute()
            else self._files.makeQualified(root_path)
        ).toString()
        self._seen_version: int | None = None

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a consistent snapshot of all tables at `version`, defaulting to the latest commit."""
        return Snapshot(self.spark, self.root, self._listing(version))

    def read(self, name: str) -> DataFrame:
        """Read the named table as of the latest commit."""
        return self.snapshot().read(name)

    def begin(self) -> Transaction:
        """Begin a transaction from the latest commit. Its changes are not visible until it is committed."""
        return Transaction(self.spark, self.root, self._listing())

    def commit(self, txn: Transaction) -> None:
        """Commit a transaction, failing if any table or progress marker it modifies has changed since it began."""
        with _COMMIT_LOCK:
            self._add_listing(txn.applied_to(self._listing()))
            catalog.follow(self.snapshot, backwards=txn.cascades)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Yield a transaction that is committed if the `with` block succeeds and discarded if it raises."""
        txn = self.begin()
        yield txn
        self.commit(txn)

    def _listing_path(self, version: int) -> Any:
        return self._path(f"{self.root}/_commits/{version:012d}.json")

    def _newest_version(self) -> int:
        # Streams can accumulate years of commits, so list the directory once, then probe from the last version seen.
        version = self._seen_version
        if version is None:
            commits = self._files.globStatus(self._path(f"{self.root}/_commits/*.json"))
            version = (
                int(commits[len(commits) - 1].getPath().getName().removesuffix(".json"))
                if commits
                else 0
            )
        while self._files.exists(self._listing_path(version + 1)):
            version += 1
        self._seen_version = version
        return version

    def _listing(self, version: int | None = None) -> dict[str, Any]:
        if not (version := self._newest_version() if version is None else version):
            return {"version": 0, "tables": {}, "marks": {}}
        stream = self._files.open(self._listing_path(version))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _add_listing(self, manifest: dict[str, Any]) -> None:
        temp_path = self._path(f"{self.root}/_commits/{uuid.uuid4().hex}.draft")
        final_path = self._listing_path(manifest["version"])
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise RuntimeError(
                f"Another application is writing to {self.root}; nothing was committed."
            )


def _new_write_path(name: str) -> str:
    return f"{name}/write={uuid.uuid4().hex}"
