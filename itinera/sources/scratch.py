"""Materialize intermediate results so that they survive executor loss.

Results are written to the shared directory set in `spark.checkpoint.dir`. They are read lazily, possibly long after a
job returns, so only `Steps` deletes its superseded checkpoints. Set a retention policy on the directory.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, fall back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="itinera-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to truncate lineage, preserving partitioning and order."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


class Steps:
    """Manage the checkpoints of an iterative computation, keeping only the latest on disk."""

    def __init__(self) -> None:
        self._newest: DataFrame | None = None

    def checkpointed(self, rows: DataFrame) -> DataFrame:
        """Checkpoint `rows` and clean up its shuffle files. The previous call's result becomes unreadable."""
        checkpointed_df = checkpointed(rows)
        rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
        self.discard()
        self._newest = checkpointed_df
        return checkpointed_df

    def discard(self) -> None:
        """Delete this instance's latest checkpoint, which Spark would keep at least until garbage collection."""
        if self._newest is not None:
            spark = self._newest.sparkSession
            rdd = self._newest._jdf.queryExecution().logical().rdd()
            checkpoint_path = spark._jvm.org.apache.hadoop.fs.Path(
                rdd.getCheckpointFile().get()
            )
            checkpoint_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                checkpoint_path, True
            )
            self._newest = None


def staged(rows: DataFrame, dictionaries: bool = True) -> DataFrame:
    """Materialize `rows` as Parquet. Unlike a checkpoint, this provides size statistics and supports column pruning.

    High-cardinality values, such as hashes, are written faster without dictionary encoding (`dictionaries=False`).
    """
    staging_path = new_scratch_path(rows.sparkSession, "staged")
    rows.write.option("parquet.enable.dictionary", dictionaries).parquet(staging_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(staging_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the `with` block. Lineage is preserved, so lost partitions are recomputed."""
    was_cached = rows.is_cached
    try:
        yield rows if was_cached else rows.persist()
    finally:
        if not was_cached:
            rows.unpersist()
