"""Helpers for measuring an action's shuffle and I/O volume using Spark task metrics."""

import random
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_stage_metric(
    spark: SparkSession, action: Callable[[], object], metric: str = "shuffleWriteBytes"
) -> int:
    """Run `action` and return the sum of a stage metric across all jobs it triggers."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        getattr(store.lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def generate_incompressible_text(size: int, seed: int) -> str:
    """Generate a test string of `size` random hex digits that compresses poorly."""
    return random.Random(seed).randbytes(size // 2).hex()
