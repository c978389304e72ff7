"""Streaming job that maintains the latest value per vehicle and channel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalyard.archive import Archive
from signalyard.sinks.buckets import BucketedTable
from signalyard.streaming.runner import Schedule
from signalyard.workspace import materialize


def latest_values_table(
    spark: SparkSession, path: str, buckets: int = 16
) -> BucketedTable:
    """Return the output table of :func:`maintain_latest_values`; ``file``, ``t`` and ``seq`` identify the sample."""
    schema = "vehicle string, channel string, abs_time timestamp, reading double, file string, t double, seq bigint"
    return BucketedTable(
        spark, path, schema, F.pmod(F.xxhash64("vehicle"), F.lit(buckets))
    )


def _get_latest_per_channel(rows: DataFrame) -> DataFrame:
    latest_sample = F.max(
        F.struct(
            "abs_time",
            "file",
            "t",
            F.bitwise_not("seq").alias("precedence"),
            "seq",
            "reading",
        )
    )
    per_channel = rows.groupBy("vehicle", "channel").agg(latest_sample.alias("newest"))
    return per_channel.select("vehicle", "channel", "newest.*").drop("precedence")


def maintain_latest_values(
    samples: DataFrame,
    schedule: Schedule,
    archive: Archive,
    channels: Sequence[str],
    table: BucketedTable,
) -> StreamingQuery:
    """Track each vehicle's latest reading of ``channels`` by absolute time, regardless of arrival order.

    All state is stored in the output table. A stateful stream would disable adaptive query execution,
    which is needed to split the skewed partition of a long recording in the join with its conversion rules.
    """
    usable_samples = archive.with_samples(samples).dated_usable(channels)
    timestamped_samples = usable_samples.withColumns(
        {"abs_time": F.timestamp_micros("micros"), "reading": F.col("value_number")}
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        updates = materialize(_get_latest_per_channel(batch_df))
        buckets = table.recovered().buckets_of(updates)
        table.replace(
            buckets, _get_latest_per_channel(table.read(buckets).unionByName(updates))
        )

    return schedule.start(
        timestamped_samples.select(
            "vehicle", "channel", "abs_time", "reading", "file", "t", "seq"
        ),
        process_batch,
    )
