"""Exact per-minute statistics over a stream with late, duplicate or superseded samples.

A minimum cannot be updated incrementally when a sample is superseded, so all samples must be retained.
They are stored in a Parquet log bucketed by day and vehicle rather than in the state store, which could
never evict them. Each micro-batch recomputes only the affected minutes and reads only their buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalyard.archive import Archive
from signalyard.functions.times import MINUTE, floor_to, utc_date
from signalyard.operators.bounded import broadcast_if_small
from signalyard.sinks.buckets import BucketedTable, bucket_by_period_and_vehicle
from signalyard.streaming.runner import Schedule
from signalyard.workspace import materialize

KEY_COLUMNS = ["vehicle", "channel", "minute_start"]
_SAMPLE_LOG_SCHEMA = "file string, t double, seq bigint, reading double"


def _daily_table(spark: SparkSession, path: str, columns: str) -> BucketedTable:
    day = F.unix_date(utc_date(F.unix_micros("minute_start")))
    schema = f"vehicle string, channel string, minute_start timestamp, {columns}"
    return BucketedTable(spark, path, schema, bucket_by_period_and_vehicle(day))


def minutes_table(spark: SparkSession, path: str) -> BucketedTable:
    """Return the output table of :func:`maintain_minutes`."""
    return _daily_table(
        spark,
        path,
        "n_readings bigint, min_value double, max_value double, mean_value double",
    )


def _deduplicate_samples(samples: DataFrame) -> DataFrame:
    per_timestamp = samples.groupBy(*KEY_COLUMNS, "file", "t")
    return per_timestamp.agg(
        F.min("seq").alias("seq"), F.min_by("reading", "seq").alias("reading")
    )


def maintain_minutes(
    samples: DataFrame,
    schedule: Schedule,
    archive: Archive,
    channels: Sequence[str],
    table: BucketedTable,
) -> StreamingQuery:
    """Maintain the count, min, max and mean of the readings per vehicle, channel and UTC minute."""
    sample_log = _daily_table(
        archive.spark, f"{schedule.checkpoint}/seen", _SAMPLE_LOG_SCHEMA
    )
    usable_samples = archive.with_samples(samples).dated_usable(channels)
    minute_start = F.timestamp_micros(floor_to(F.col("micros"), MINUTE))
    timestamped_samples = usable_samples.withColumns(
        {"minute_start": minute_start, "reading": F.col("value_number")}
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Append samples as is. A retried batch is logged twice and deduplicated on read like any other duplicate.
        sample_log.write(batch_df, mode="append")
        affected_keys = materialize(batch_df.select(*KEY_COLUMNS).distinct())
        # Repartition once so that the join, deduplication and aggregation share a single shuffle.
        logged_samples = sample_log.read(
            sample_log.buckets_of(affected_keys)
        ).repartition(*KEY_COLUMNS)
        readings = _deduplicate_samples(
            logged_samples.join(
                broadcast_if_small(affected_keys), KEY_COLUMNS, "left_semi"
            )
        )
        minute_stats = readings.groupBy(*KEY_COLUMNS).agg(
            F.count("*").alias("n_readings"),
            F.min("reading").alias("min_value"),
            F.max("reading").alias("max_value"),
            F.avg("reading").alias("mean_value"),
        )
        table.upsert(materialize(minute_stats), KEY_COLUMNS)

    return schedule.start(
        timestamped_samples.select(*KEY_COLUMNS, "file", "t", "seq", "reading"),
        process_batch,
    )
