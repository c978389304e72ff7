"""Align and resample archived channels with different sample rates onto common timelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.archive import Archive
from signalyard.functions.times import SECOND
from signalyard.operators import align, clocks, fill, resample
from signalyard.operators.align import (
    WideColumn,
    label_columns,
    numeric_columns,
    text_columns,
)
from signalyard.operators.conversion import get_channel_texts, select_channels
from signalyard.operators.intervals import add_event_window_stats
from signalyard.operators.metadata import with_recording_metadata, with_wall_clock
from signalyard.operators.thinning import simplify_readings
from signalyard.session import with_sized_tasks

ANCHORED_CHANNELS = ("Speed", "Cruise", "AccelX", "Rpm", "OilTemp")


@with_sized_tasks
def master_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each recording's timeline: the indexed union of the timestamps of all its channels."""
    return clocks.master_timeline(
        clocks.channel_clocks(Archive(spark, data_dir).samples)
    )


@with_sized_tasks
def align_channels(
    spark: SparkSession,
    data_dir: str,
    channels: Sequence[str] = ("Speed", "Cruise", "OilTemp", "Pedal"),
    labelled: Sequence[str] = ("Pedal",),
) -> DataFrame:
    """Align channels in physical units on one timeline per recording, with vehicle and file metadata.

    Timestamps are matched exactly, and gaps stay null.
    """
    archive = Archive(spark, data_dir)
    wide_df = align.align(
        archive.values([*channels, *labelled]),
        numeric_columns(channels) + label_columns(labelled),
    )
    return with_recording_metadata(wide_df, archive.recordings)


@with_sized_tasks
def align_to_anchor(
    spark: SparkSession, data_dir: str, channels: Sequence[str] = ANCHORED_CHANNELS
) -> DataFrame:
    """Align channels to the timestamps of the first one listed; samples at other timestamps are dropped."""
    return align.align_to_channel(
        Archive(spark, data_dir).values(channels),
        numeric_columns(channels),
        channels[0],
    )


@with_sized_tasks
def align_to_first_channel(
    spark: SparkSession, data_dir: str, channels: Sequence[str] = ANCHORED_CHANNELS
) -> DataFrame:
    """Align channels to the timestamps of each recording's own first channel, as a signals-only export does."""
    archive = Archive(spark, data_dir)
    values = archive.values(
        per_file=align.get_default_anchor_channels(archive.channels, archive.samples)
    )
    channel = F.col("channel")
    anchor = F.col("anchor")
    selected_values = values.filter((channel == anchor) | channel.isin(*channels))
    return align.align_to_channel(
        selected_values,
        [WideColumn("anchor", anchor, anchor), *numeric_columns(channels)],
        anchor,
    )


@with_sized_tasks
def fill_forward(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str] = ("Cruise", "Gear"),
    texts: Sequence[str] = ("Marker",),
) -> DataFrame:
    """Forward-fill state and text channels along each recording's full timeline."""
    archive = Archive(spark, data_dir)
    channels = [*states, *texts]
    wide_df = align.align(
        archive.values(channels),
        numeric_columns(states) + text_columns(texts),
        timeline=archive.samples,
    )
    return fill.fill_forward(wide_df, channels, archive.samples)


@with_sized_tasks
def interpolate_linear(
    spark: SparkSession,
    data_dir: str,
    channels: Sequence[str] = ("Speed", "Altitude", "GearboxTemp"),
) -> DataFrame:
    """Linearly interpolate continuous channels in time along each recording's full timeline."""
    archive = Archive(spark, data_dir)
    wide_df = align.align(
        archive.values(channels), numeric_columns(channels), timeline=archive.samples
    )
    return fill.interpolate_linear(wide_df, channels, archive.samples)


@with_sized_tasks
def dense_frame(
    spark: SparkSession,
    data_dir: str,
    numbers: Sequence[str] = ("Speed", "Cruise", "OilTemp", "Pedal"),
    texts: Sequence[str] = ("Marker",),
) -> DataFrame:
    """Build a dense wide table per recording, filling each channel's gaps according to its type."""
    archive = Archive(spark, data_dir)
    channels = [*numbers, *texts]
    return fill.to_dense_frame(
        archive.values(channels),
        numbers,
        texts,
        select_channels(archive.samples, channels),
    )


@with_sized_tasks
def resample_raster(
    spark: SparkSession, data_dir: str, max_age: float = 10
) -> DataFrame:
    """Resample the allow-listed channels to whole seconds, filling gaps for at most ``max_age`` seconds."""
    archive = Archive(spark, data_dir)
    return resample.resample_to_seconds(
        archive.usable(archive.watch_list.allowed), max_age
    )


@with_sized_tasks
def downsample_envelope(
    spark: SparkSession, data_dir: str, seconds: int = 10
) -> DataFrame:
    """Downsample every numeric channel to per-window summaries that preserve peaks, for plotting and search."""
    return resample.compute_envelope(Archive(spark, data_dir).readings(), seconds)


@with_sized_tasks
def compress_signals(
    spark: SparkSession,
    data_dir: str,
    channels: Sequence[str] = ("Speed", "WheelLeft", "WheelRight", "Rpm"),
    error_share: float = 0.01,
) -> DataFrame:
    """Compress continuous signals for storage by dropping samples, with a bounded reconstruction error."""
    return simplify_readings(Archive(spark, data_dir).readings(channels), error_share)


@with_sized_tasks
def vehicle_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each vehicle's recordings into one wall-clock time series per allow-listed channel."""
    archive = Archive(spark, data_dir)
    return resample.merge_recordings(archive.dated_usable(archive.watch_list.allowed))


@with_sized_tasks
def marker_context(spark: SparkSession, data_dir: str, seconds: int = 5) -> DataFrame:
    """Summarise the vehicle's speed around every marker event, across recording boundaries."""
    archive = Archive(spark, data_dir)
    texts = get_channel_texts(
        *[
            select_channels(table, ["Marker"])
            for table in (archive.samples, archive.channels)
        ]
    )
    markers = with_wall_clock(texts, archive.recordings).select(
        "file", "t", "value_text", "vehicle", "micros"
    )
    speeds = resample.build_vehicle_series(archive.dated_usable(["Speed"]))
    return add_event_window_stats(markers, speeds, seconds * SECOND).select(
        "file",
        "t",
        F.col("value_text").alias("marker"),
        F.timestamp_micros("micros").alias("abs_time"),
        "n_readings",
        *[
            F.col(f"{stat}_value").alias(f"{stat}_speed")
            for stat in ("min", "max", "mean")
        ],
    )
