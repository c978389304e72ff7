"""Resample readings to regular grids and merge them into one wall-clock timeline per vehicle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.values import floor_to_multiple
from signalyard.operators.dedupe import SERIES_KEY
from signalyard.operators.series import series_by_offset, with_neighbours


def latest_reading() -> Column:
    """Return an aggregate over usable samples that selects the ``t`` and ``reading`` of the latest one."""
    return F.max(
        F.struct(
            "t",
            F.bitwise_not("seq").alias("precedence"),
            F.col("value_number").alias("reading"),
        )
    )


def resample_to_seconds(usable_samples: DataFrame, max_age: float) -> DataFrame:
    """Forward-fill each channel to every whole second between its first and last reading.

    Seconds whose latest reading is older than ``max_age`` are omitted.
    """
    # Only the last reading up to each whole second can appear in the output, so drop the rest before the shuffle.
    latest_per_second = (
        usable_samples.groupBy(*SERIES_KEY, F.ceil("t").alias("second"))
        .agg(latest_reading().alias("latest"))
        .select(*SERIES_KEY, "latest.t", "latest.reading")
    )
    t, grid_t = F.col("t"), F.col("grid_t")
    first_second = F.ceil(t)
    last_second = F.least(
        F.coalesce(F.ceil("next_t") - 1, F.floor(t)), F.ceil(t + max_age)
    )
    return (
        with_neighbours(
            latest_per_second, series_by_offset(*SERIES_KEY), following=["t"]
        )
        .withColumn(
            "grid_t",
            F.explode(
                F.when(
                    first_second <= last_second, F.sequence(first_second, last_second)
                )
            ),
        )
        .filter(grid_t - t <= max_age)
        .select(*SERIES_KEY, grid_t, "reading", (t + 0.0).alias("source_t"))
    )


def compute_envelope(readings: DataFrame, bucket_seconds: int) -> DataFrame:
    """Compute the count, min, max, mean, first and last reading of each channel per time bucket."""
    return readings.groupBy(
        *SERIES_KEY, floor_to_multiple(F.col("t"), bucket_seconds).alias("bucket_t")
    ).agg(
        F.count("*").alias("n_readings"),
        F.min("reading").alias("min_value"),
        F.max("reading").alias("max_value"),
        F.avg("reading").alias("mean_value"),
        F.min_by("reading", "t").alias("open_value"),
        F.max_by("reading", "t").alias("close_value"),
    )


def build_vehicle_series(timestamped_samples: DataFrame) -> DataFrame:
    """Return ``vehicle, micros, reading`` for one channel's usable samples with wall-clock timestamps.

    Overlapping recordings are deduplicated per timestamp by keeping the reading with the smallest file name.
    """
    preferred_reading = F.min_by("value_number", F.struct("file", "t", "seq"))
    return timestamped_samples.groupBy("vehicle", "micros").agg(
        preferred_reading.alias("reading")
    )


def merge_recordings(timestamped_samples: DataFrame) -> DataFrame:
    """Deduplicate readings by vehicle, channel and absolute time, preferring the recording that started first.

    ``file`` identifies that recording, and ``n_files`` counts all recordings with a reading for the same key.
    """
    per_file = timestamped_samples.groupBy(
        "micros", "channel", "vehicle", "start_time", "file"
    ).agg(F.min_by("value_number", F.struct("t", "seq")).alias("reading"))
    return (
        per_file.groupBy("micros", "channel", "vehicle")
        .agg(
            F.min(F.struct("start_time", "file", "reading")).alias("winner"),
            F.count("*").alias("n_files"),
        )
        .select(
            "vehicle",
            "channel",
            F.timestamp_micros("micros").alias("abs_time"),
            "winner.reading",
            "winner.file",
            "n_files",
        )
    )
