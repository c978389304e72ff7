"""Enrich rows with recording metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions import names
from signalyard.functions.times import HOUR, absolute_micros
from signalyard.operators.bounded import broadcast_if_small
from signalyard.operators.series import SeriesSpec, with_neighbours
from signalyard.schemas import TAG_TYPES


def with_vehicle(df: DataFrame) -> DataFrame:
    """Add ``vehicle``, the first field of the file name in ``file``."""
    return df.withColumn("vehicle", names.filename_field(F.col("file")))


def with_lineage(df: DataFrame) -> DataFrame:
    """Add the lineage columns ``vehicle_id`` and ``source_file``, which trace a row back to its upload."""
    return df.withColumns(names.lineage_columns(F.col("file")))


def with_recording_metadata(df: DataFrame, recordings: DataFrame) -> DataFrame:
    """Add the four tag columns after ``file``. Recordings without a header or a complete file name are dropped."""
    file = F.col("file")
    tags = (
        recordings.filter(names.has_full_name(file))
        .withColumns(names.recording_tag_columns(file, F.col("start_time")))
        .select("file", *TAG_TYPES)
    )
    return broadcast_if_small(tags, recordings).join(df, "file")


def select_headers(recordings: DataFrame) -> DataFrame:
    """Return ``file, start_time, vehicle`` for each recording."""
    return with_vehicle(recordings.select("file", "start_time"))


def with_micros(df: DataFrame) -> DataFrame:
    """Add ``micros``, the absolute time in microseconds of offset ``t`` from ``start_time``."""
    return df.withColumn("micros", absolute_micros(F.col("start_time"), F.col("t")))


def with_wall_clock(df: DataFrame, recordings: DataFrame) -> DataFrame:
    """Add ``start_time``, ``vehicle`` and ``micros``. Rows from files without a header are dropped."""
    return with_micros(df.join(broadcast_if_small(select_headers(recordings)), "file"))


def pair_consecutive_recordings(recordings: DataFrame) -> DataFrame:
    """Return ``file, previous_file``, pairing each recording with the previous one from the same logger."""
    start_times = recordings.select(
        "file",
        names.logger(F.col("file")).alias("logger"),
        F.unix_micros("start_time").alias("micros"),
    )
    logger_series = SeriesSpec(("logger",), "micros", HOUR, ties=("file",))
    paired = with_neighbours(start_times, logger_series, previous=["file"])
    return paired.filter(F.col("previous_file").isNotNull()).select(
        "file", "previous_file"
    )
