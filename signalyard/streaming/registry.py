"""Registry of the channels that each vehicle has logged.

Counts come from a streaming aggregation whose state grows with fleet size, not with stream length.
Each micro-batch upserts only the rows that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalyard.operators.bounded import broadcast_if_small
from signalyard.operators.conversion import with_types
from signalyard.operators.metadata import select_headers
from signalyard.sinks.buckets import BucketedTable
from signalyard.streaming.runner import Schedule
from signalyard.workspace import materialize

KEY_COLUMNS = ["vehicle", "channel"]


def registry_table(spark: SparkSession, path: str, buckets: int = 16) -> BucketedTable:
    """Return the output table of :func:`maintain_registry`."""
    schema = (
        "vehicle string, channel string, n_recordings bigint, first_seen timestamp, last_seen timestamp, "
        "last_file string, last_type string"
    )
    return BucketedTable(
        spark, path, schema, F.pmod(F.xxhash64("vehicle"), F.lit(buckets))
    )


def maintain_registry(
    channels: DataFrame, schedule: Schedule, recordings: DataFrame, table: BucketedTable
) -> StreamingQuery:
    """Track the recording count, first and last seen times, and latest file and type per vehicle and channel."""
    latest_recording = F.max(F.struct("start_time", "file", "dtype"))
    updates = (
        with_types(channels)
        .join(broadcast_if_small(select_headers(recordings)), "file")
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.count("*").alias("n_recordings"),
            F.min("start_time").alias("first_seen"),
            latest_recording["start_time"].alias("last_seen"),
            latest_recording["file"].alias("last_file"),
            latest_recording["dtype"].alias("last_type"),
        )
    )
    return schedule.start(
        updates, lambda batch_df, _: table.upsert(materialize(batch_df), KEY_COLUMNS)
    )
