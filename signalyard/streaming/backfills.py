"""Backfills that replay a data directory's full history through each streaming job and return the resulting table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from signalyard.archive import Archive
from signalyard.operators.inventory import get_complete_outputs
from signalyard.schemas import OUTPUT_KEY, TAG_TYPES
from signalyard.session import with_sized_tasks
from signalyard.sources.staged import StagedFolder, read_or_empty
from signalyard.sources.watch_list import read_watch_list
from signalyard.streaming import landing, latest_values, minutes, registry, sessions
from signalyard.streaming.runner import replay
from signalyard.workspace import new_scratch_path


@with_sized_tasks
def stream_stage_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage recordings as they land, tolerating restarts, corrupt files and duplicate uploads."""
    folder = new_scratch_path(spark, "stream-staged")
    job = partial(
        landing.stage_continuously,
        destination=f"{folder}/staged",
        error_table=f"{folder}/errors",
    )
    replay(spark, data_dir, "landing_files", job)
    outputs = get_complete_outputs(StagedFolder(spark, f"{folder}/staged").parts())
    return outputs.filter("n_rows > 0").select(
        OUTPUT_KEY, "path", *TAG_TYPES, "n_rows", "n_values"
    )


@with_sized_tasks
def stream_watch_list_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a recording lands with no usable value for a watch-list channel."""
    alerts_path = new_scratch_path(spark, "alerts")
    job = partial(
        landing.raise_alerts,
        watch_list=read_watch_list(spark, data_dir),
        alert_table=alerts_path,
    )
    replay(spark, data_dir, "landing_files", job)
    return read_or_empty(spark, alerts_path, landing.ALERT_SCHEMA)


@with_sized_tasks
def stream_channel_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a registry of which channels each vehicle has logged, when, and with which data type."""
    table = registry.registry_table(spark, new_scratch_path(spark, "registry"))
    job = partial(
        registry.maintain_registry,
        recordings=Archive(spark, data_dir).recordings,
        table=table,
    )
    replay(spark, data_dir, "channels", job)
    return table.read()


@with_sized_tasks
def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest value for each vehicle and watch-list channel."""
    archive = Archive(spark, data_dir)
    table = latest_values.latest_values_table(spark, new_scratch_path(spark, "latest"))
    job = partial(
        latest_values.maintain_latest_values,
        archive=archive,
        channels=archive.watch_list.names,
        table=table,
    )
    replay(spark, data_dir, "samples", job)
    return table.read().drop("t", "seq")


@with_sized_tasks
def stream_minute_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-minute statistics for the allow-listed channels, handling late and duplicate samples."""
    archive = Archive(spark, data_dir)
    table = minutes.minutes_table(spark, new_scratch_path(spark, "minutes"))
    job = partial(
        minutes.maintain_minutes,
        archive=archive,
        channels=archive.watch_list.allowed,
        table=table,
    )
    replay(spark, data_dir, "samples", job)
    return table.read()


@with_sized_tasks
def stream_logging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each vehicle's logging sessions, merging them when late samples close a gap."""
    table = sessions.sessions_table(spark, new_scratch_path(spark, "sessions"))
    job = partial(
        sessions.maintain_sessions,
        recordings=Archive(spark, data_dir).recordings,
        table=table,
    )
    replay(spark, data_dir, "samples", job)
    return table.read()
