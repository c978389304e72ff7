"""Spark configuration tuned for recordings, and a session builder for the command line."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from signalyard.sources.tables import table_path
from signalyard.storage import get_size_bytes

RUNTIME_DEFAULTS = {
    # Samples compress to a few bytes each, so one megabyte is already enough work for a task.
    # These two settings lower the minimum task input size; large inputs are split as usual.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Split skewed join partitions above a few million samples, even if that adds a shuffle downstream.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A row may hold a whole file, so limit the Arrow batches sent to Python workers by bytes, not row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # In multi-step jobs, delete each step's shuffle files when it ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Spark sizes tasks by compressed bytes, but a sample is about 60 times larger in memory.
# These settings keep a task near 2 million samples; Spark's defaults would allow over 30 million.
TASK_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}
STORED_BYTES_PER_PARTITION = 2 << 20
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

STARTUP_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def apply_defaults(
    spark: SparkSession, further: dict[str, str] | None = None
) -> SparkSession:
    """Apply the runtime defaults and any extra settings in ``further``, without overriding values already set."""
    # A dataset has one directory per recording, and by default Spark would start a task to list each one.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 4
        * spark.sparkContext.defaultParallelism
    }
    for key, value in (RUNTIME_DEFAULTS | listing_conf | (further or {})).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def with_defaults(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an entry point to call ``apply_defaults`` on the caller's session before running."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return job(apply_defaults(spark), *args, **kwargs)

    return wrapper


def size_tasks(spark: SparkSession, data_dir: str) -> SparkSession:
    """Apply the defaults, and scale the partition count with the input size to keep tasks small.

    Adaptive query execution coalesces small shuffle partitions but never splits those of an aggregation
    or a window. The initial partition count is therefore raised, never lowered, to fit the stored recordings.
    """
    apply_defaults(spark, TASK_DEFAULTS)
    size_bytes = max(
        get_size_bytes(spark, table_path(data_dir, table))
        for table in ("samples", "landing_files")
    )
    num_partitions = size_bytes // STORED_BYTES_PER_PARTITION
    if num_partitions > int(
        spark.conf.get(INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(INITIAL_PARTITIONS_KEY, num_partitions)
    return spark


def with_sized_tasks(report: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a report on recordings to call ``size_tasks`` on the caller's session before running."""

    @wraps(report)
    def wrapper(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        return report(size_tasks(spark, data_dir), data_dir, *args, **kwargs)

    return wrapper


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session; if ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("signalyard").config(
        map=STARTUP_DEFAULTS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())
