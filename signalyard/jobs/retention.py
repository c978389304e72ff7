"""Move expired recordings in full from a live archive to a cold archive with the same tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.times import absolute_micros
from signalyard.jobs.archive_load import open_archive_table, run_per_table_in_parallel
from signalyard.operators.bounded import broadcast_if_small, hint_shuffle_join
from signalyard.schemas import ARCHIVE_TABLES
from signalyard.sinks.buckets import BucketedTable
from signalyard.workspace import materialize


def get_recording_end_times(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each header with ``last_t`` and ``end_time``: the last sample's timestamp, or the start time if it has none."""
    recordings, samples = (
        open_archive_table(spark, archive_dir, name).read()
        for name in ("recordings", "samples")
    )
    last_offsets = samples.groupBy("file").agg(F.max("t").alias("last_t"))
    end_micros = absolute_micros(F.col("start_time"), F.coalesce("last_t", F.lit(0.0)))
    return recordings.join(hint_shuffle_join(last_offsets), "file", "left").withColumn(
        "end_time", F.timestamp_micros(end_micros)
    )


def _open_archive_tables(
    spark: SparkSession, archive_dir: str
) -> dict[str, BucketedTable]:
    return {
        name: open_archive_table(spark, archive_dir, name).recovered()
        for name in ARCHIVE_TABLES
    }


def expire_recordings(
    spark: SparkSession, archive_dir: str, cold_dir: str, cutoff: datetime
) -> DataFrame:
    """Move all rows of each recording that ended before ``cutoff`` to ``cold_dir``, and return each moved ``file``.

    The archive must have been written by ``archive_load``. Files without a header are not moved. All tables
    are copied before anything is deleted, and headers are deleted last, so an interrupted run can be retried
    without losing or duplicating rows.
    """
    live_tables = _open_archive_tables(spark, archive_dir)
    cold_tables = _open_archive_tables(spark, cold_dir)
    if (
        not live_tables["recordings"].stored_buckets()
        and not live_tables["recordings"].read().isEmpty()
    ):
        raise ValueError(
            f"{archive_dir} is not a writable archive; start one with copy_archive"
        )

    # An interrupted run may have already deleted the samples that determine a recording's end time.
    copied_headers = (
        cold_tables["recordings"]
        .read()
        .select("file", "start_time", F.lit(True).alias("is_copied"))
    )
    headers = get_recording_end_times(spark, archive_dir).join(
        hint_shuffle_join(copied_headers), ["file", "start_time"], "left"
    )
    is_expired = (F.col("end_time") < cutoff) | (
        F.col("is_copied") & F.col("last_t").isNull()
    )
    expired_files = materialize(headers.filter(is_expired).select("file"))

    def copy_to_cold(name: str) -> None:
        expired_rows = (
            live_tables[name]
            .read(live_tables[name].buckets_of(expired_files))
            .join(broadcast_if_small(expired_files), "file", "left_semi")
        )
        cold_tables[name].reload(
            materialize(expired_rows.select("file").distinct()), expired_rows
        )

    def delete_from_live(name: str) -> None:
        live_tables[name].reload(expired_files)

    run_per_table_in_parallel(spark, copy_to_cold)
    run_per_table_in_parallel(
        spark,
        delete_from_live,
        [name for name in ARCHIVE_TABLES if name != "recordings"],
    )
    delete_from_live("recordings")
    return expired_files
