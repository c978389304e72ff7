"""Sessionization of each vehicle's logging activity. Sessions are merged when late samples close a gap."""

from __future__ import annotations

from collections import defaultdict
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalyard.functions.times import SECOND, floor_to, utc_date
from signalyard.operators.intervals import merge_intervals, compute_recording_spans
from signalyard.sinks.buckets import (
    VEHICLE_SHARDS,
    BucketedTable,
    bucket_by_period_and_vehicle,
)
from signalyard.streaming.runner import Schedule
from signalyard.workspace import materialize

DAYS_PER_BUCKET = 7


def sessions_table(spark: SparkSession, path: str) -> BucketedTable:
    """Return the output table of :func:`maintain_sessions`, bucketed by vehicle and session end time."""
    schema = "vehicle string, session_start timestamp, session_end timestamp, min_file string, max_file string"
    day = F.unix_date(utc_date(F.unix_micros("session_end")))
    return BucketedTable(
        spark,
        path,
        schema,
        bucket_by_period_and_vehicle(floor_to(day, DAYS_PER_BUCKET)),
    )


def maintain_sessions(
    samples: DataFrame,
    schedule: Schedule,
    recordings: DataFrame,
    table: BucketedTable,
    pause: int = 60,
) -> StreamingQuery:
    """Maintain each vehicle's sessions, separated by an inactivity gap of at least ``pause`` seconds.

    All state is stored in the output table. Each micro-batch is reduced to one interval per file and
    ``pause / 2`` window, which is too short to contain a session gap. These intervals are merged with
    the stored sessions in the same vehicle shards whose buckets are recent enough to be affected.
    Only buckets in which a session changed are rewritten.
    """
    boundary_columns = {"start": "session_start", "end": "session_end"}
    file_aggs = {"min_file": F.min("min_file"), "max_file": F.max("max_file")}
    max_gap = pause * SECOND - 1

    def process_batch(batch_df: DataFrame, _: int) -> None:
        spans = compute_recording_spans(
            batch_df, recordings, F.floor(F.col("t") / (pause / 2))
        )
        new_intervals = materialize(
            spans.withColumns(dict.fromkeys(file_aggs, F.col("file"))).drop("file")
        )
        earliest_affected_end = F.timestamp_micros(F.col("start") - max_gap).alias(
            "session_end"
        )
        min_bucket_by_shard = defaultdict(lambda: inf)
        for bucket in sorted(
            table.buckets_of(new_intervals.select("vehicle", earliest_affected_end)),
            reverse=True,
        ):
            min_bucket_by_shard[bucket % VEHICLE_SHARDS] = bucket
        buckets = table.recovered().stored_buckets()
        stored_sessions = table.read(
            [
                bucket
                for bucket in buckets
                if bucket >= min_bucket_by_shard[bucket % VEHICLE_SHARDS]
            ]
        )
        stored_intervals = stored_sessions.withColumns(
            {
                micros_col: F.unix_micros(ts_col)
                for micros_col, ts_col in boundary_columns.items()
            }
        ).select(*new_intervals.columns)
        merged_intervals = merge_intervals(
            stored_intervals.union(new_intervals), max_gap, file_aggs
        )
        merged_sessions = merged_intervals.withColumns(
            {
                ts_col: F.timestamp_micros(micros_col)
                for micros_col, ts_col in boundary_columns.items()
            }
        )
        updated_sessions = materialize(merged_sessions.select(*stored_sessions.columns))
        changed_buckets = table.buckets_of(
            stored_sessions.union(updated_sessions)
            .groupBy(*stored_sessions.columns)
            .count()
            .filter("count = 1")
        )
        table.replace(changed_buckets, table.within(updated_sessions, changed_buckets))

    return schedule.start(samples.select("file", "t"), process_batch)
