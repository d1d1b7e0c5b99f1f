"""Spark session setup and related helpers for jobs."""

import re
import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The daily KPI's streaming state never expires, so keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
if sys.platform == "linux":
    # Without its native library, Hadoop spawns chmod for each local file; vfork makes that cheaper.
    DEFAULT_SETTINGS["spark.driver.extraJavaOptions"] = (
        "-Djdk.lang.Process.launchMechanism=vfork"
    )


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with convenient defaults. Job results do not depend on them."""
    builder = SparkSession.builder.appName("quaylog")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set on the session."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def escape_sql_string(value: str) -> str:
    """Escape a value for use in a single-quoted SQL string literal."""
    return re.sub(r"(['\\])", r"\\\1", value)


def task_count(spark: SparkSession) -> int:
    """Return the task count for a stage that is more expensive than its input size suggests.

    A cluster may scale up to its shuffle partition count, while local mode is limited by its cores.
    """
    cores = spark.sparkContext.defaultParallelism
    target_tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores)
    return min(target_tasks, 2 * cores) if is_local(spark) else target_tasks


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file listing parallelism. A file stream would otherwise launch one task per file."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return setting(spark, name, str(task_count(spark)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently; wait for all and raise the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
