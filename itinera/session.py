"""Helpers for creating Spark sessions, running independent actions concurrently and releasing driver memory."""

import ctypes
import gc
import platform
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from py4j.java_gateway import get_java_class
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings do not affect job results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, with `settings` overriding the defaults. `master` defaults to that of `spark-submit`."""
    builder = SparkSession.builder.appName("itinera").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with its own session state and the same catalog as `spark`, which remains active."""
    new_session = spark.newSession()
    # PySpark activates every session it constructs, so reactivate the original.
    SparkSession(spark.sparkContext, spark._jsparkSession)
    return new_session


def release_driver_memory(spark: SparkSession) -> bool:
    """Release freed driver memory to the OS. Return whether the JVM also supports trimming its native heap.

    Building models and compiling query plans cause brief memory spikes. The C allocator retains that memory in
    per-thread arenas, outside any heap limit, so it accumulates in long-running jobs.
    """
    gc.collect()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
    management = spark._jvm.javax.management
    arguments = spark.sparkContext._gateway.new_array(spark._jvm.Object, 4)
    arguments[0] = management.ObjectName("com.sun.management:type=DiagnosticCommand")
    arguments[1] = "systemTrimNativeHeap"
    # Py4J cannot access the class that implements MBeanServer, so call the method through reflection.
    [invoke] = (
        method
        for method in get_java_class(management.MBeanServer).getMethods()
        if method.getName() == "invoke"
    )
    try:
        invoke.invoke(
            spark._jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )
    except Py4JError:
        return False
    return True


@contextmanager
def in_background(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> Iterator[list[Future[T]]]:
    """Start a few independent Spark actions, one thread each, and yield their futures. Wait for all of them on exit."""
    actions = list(actions)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        yield [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilisation, and return their results in order."""
    with in_background(spark, actions) as futures:
        return [future.result() for future in futures]
