"""Partitioning and bucketing of stored tables, using Spark's built-in writer."""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Name of the partition column, used in directory names and in SQL.
PARTITION_COLUMN = "particao"

RANGE_SIZE = 2**20

# Range numbers wrap around at this limit, which bounds the partition count even for widely scattered keys.
MAX_RANGES = 2**12


class Partitioning(NamedTuple):
    """Partition spec. `by` is an integer SQL expression; `buckets` enables bucketing and sorting on `bucket_by`."""

    by: str | None = None
    bucket_by: str | None = None
    buckets: int = 0

    def write(
        self, df: DataFrame, root: str, relative_path: str, gathered: bool = False
    ) -> dict[str, str]:
        """Write `df` to a new `relative_path` under `root` and return the directory of each partition written.

        Set `gathered` to skip the shuffle if `df` is already clustered so that each task has few partitions or buckets.
        """
        spark = df.sparkSession
        path = f"{root}/{relative_path}"
        if self.by is None:
            df.write.parquet(path)
            return {"0": relative_path}
        partitioned_df = df.withColumn(PARTITION_COLUMN, F.expr(self.by))
        # Rebalancing sends each output file's rows to one task, but splits skewed partitions (e.g. hot keys) over many.
        if self.buckets:
            bucketed_df = partitioned_df.withColumn(
                "_bucket", F.pmod(F.hash(self.bucket_by), self.buckets)
            )
            writer = (
                partitioned_df
                if gathered
                else bucketed_df.hint("rebalance", PARTITION_COLUMN, "_bucket").drop(
                    "_bucket"
                )
            ).write
            # Spark only supports bucketed writes to tables. This table is external, so dropping it keeps the files.
            name = f"writing_{uuid.uuid4().hex}"
            writer = writer.bucketBy(self.buckets, self.bucket_by).sortBy(
                self.bucket_by
            )
            writer.saveAsTable(name, "parquet", partitionBy=PARTITION_COLUMN, path=path)
            spark.sql(f"DROP TABLE {name}")
        else:
            (
                partitioned_df
                if gathered
                else partitioned_df.hint("rebalance", PARTITION_COLUMN)
            ).write.parquet(path, partitionBy=PARTITION_COLUMN)
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return {
            name.split("=")[1]: f"{relative_path}/{name}"
            for name in names
            if name.startswith(PARTITION_COLUMN)
        }


SINGLE_PARTITION = Partitioning()


def range_partitioning(key: str, range_size: int | None = None) -> Partitioning:
    """Partition by ranges of `range_size` keys, so recent keys touch few partitions. Non-numeric keys map to 0."""
    return Partitioning(
        f"pmod(coalesce(try_cast({key} AS bigint), 0) div {range_size or RANGE_SIZE}, {MAX_RANGES})"
    )
