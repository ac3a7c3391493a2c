"""Spark session settings that the library relies on, and concurrent job submission."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

# Maximum number of IN filter keys pushed down to Parquet's page index to avoid a full scan.
MAX_IN_FILTER_KEYS = 500

# Settings required for correct results.
REQUIRED_SETTINGS = {
    # Event times without a time zone are treated as UTC, and report dates use UTC.
    "spark.sql.session.timeZone": "UTC",
    # A payload with duplicate keys is still valid JSON.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance, so values already set by the cluster take precedence.
PREFERRED_SETTINGS = {
    # The default INT96 encoding has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Longer IN lists are pushed down only as a min/max range, which prunes very little.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_IN_FILTER_KEYS),
    # Avoids a sort in tasks that write to only a few partition directories.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    # By default, listing a day-partitioned table takes one task per partition directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Cached batches are mostly unique payloads, which cost time to compress and don't shrink.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Keeps a sketch per day and ward in task memory, avoiding sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# These only take effect when the application starts.
STARTUP_SETTINGS = {
    # The Spark UI exposes query plans, whose literals can contain patient IDs.
    "spark.ui.enabled": "false",
    # A streaming job reuses the same few hundred generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing each column expression's call site costs several JVM calls per operator.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Rows take about five times their Parquet size in a sort, so this fits in 1 GB of task memory.
_STORED_BYTES_PER_PARTITION = 128 * 2**20
# Beyond this, shuffle blocks get so small that spilling larger partitions is cheaper.
_MAX_PARTITIONS = 50_000


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the required and preferred settings to an existing session, and return it."""
    for key, value in (PREFERRED_SETTINGS | REQUIRED_SETTINGS).items():
        if key in REQUIRED_SETTINGS or spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "wardline", **settings: str) -> SparkSession:
    """Get or create a configured session, leaving master and executor sizes to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_SETTINGS | settings
    )
    return configure_session(builder.getOrCreate())


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial partition count for batch shuffles, before AQE coalescing."""
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def size_shuffles(spark: SparkSession, stored_bytes: int) -> None:
    """Increase the shuffle partition count if needed for a table of size ``stored_bytes``.

    AQE coalesces smaller shuffles at runtime, and streaming state is not affected.
    """
    required_partitions = min(
        stored_bytes // _STORED_BYTES_PER_PARTITION, _MAX_PARTITIONS
    )
    if required_partitions > get_shuffle_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, required_partitions)


def run_concurrently(
    spark: SparkSession, actions: Mapping[Key, Callable[[], Result]]
) -> dict[Key, Result]:
    """Run independent Spark actions concurrently so straggler tasks don't leave the cluster idle.

    Waits for every action, then raises the first failure if there was one.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action))
            for key, action in actions.items()
        }
    return {key: future.result() for key, future in futures.items()}
