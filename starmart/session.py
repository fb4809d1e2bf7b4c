"""SparkSession setup and accessors for the library's configuration."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES_CONF = "spark.starmart.broadcastBytes"
HOT_KEY_ROWS_CONF = "spark.starmart.hotKeyRows"
PARTITION_GRAIN_CONF = "spark.starmart.partitionGrain"

T = TypeVar("T")


def create_session_builder(app_name: str = "starmart") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets the master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        # Capturing the Python call site of every column expression doubles plan construction time.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # HotSpot won't JIT-compile methods above this size, which codegen can exceed on wide rows.
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        # Avoid launching one task per partition when listing a date-partitioned table.
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "400")
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 * 1024 * 1024)))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a skewed key is split across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "50000"))


def get_partition_grain(spark: SparkSession) -> str | None:
    """Return the grain for all date-partitioned tables in a new store, or ``None`` if unset."""
    grain = spark.conf.get(PARTITION_GRAIN_CONF, None)
    if grain not in (None, "day", "week", "month"):
        raise ValueError(
            f"{PARTITION_GRAIN_CONF} must be day, week or month, not {grain!r}"
        )
    return grain


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs don't leave the cluster idle.

    Waits for all actions to finish before returning or raising.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
