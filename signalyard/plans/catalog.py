"""Audits of the archive's recording metadata: coverage, schema drift and completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.archive import Archive
from signalyard.functions.names import base_name
from signalyard.operators import coverage, drift, integrity, intervals, layouts, renames
from signalyard.session import with_sized_tasks
from signalyard.sources.tables import read_table


@with_sized_tasks
def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the declared, supported and actually logged channels of every recording."""
    archive = Archive(spark, data_dir)
    return coverage.channel_counts(
        archive.recordings, archive.channels, archive.samples
    )


@with_sized_tasks
def watch_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count the present and missing watch-list channels of each recording."""
    archive = Archive(spark, data_dir)
    return coverage.coverage_summary(
        archive.recordings, archive.channels, archive.watch_list.names
    )


@with_sized_tasks
def fleet_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each watch-list channel is declared and usable, by vehicle and month, and overall."""
    archive = Archive(spark, data_dir)
    watched_channels = archive.watch_list.names
    return coverage.coverage_rollup(
        archive.recordings,
        archive.channels,
        archive.usable(watched_channels),
        watched_channels,
    )


@with_sized_tasks
def channel_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested pair, list the channels present in the recording but absent from its baseline."""
    return drift.channel_diff(
        read_table(spark, data_dir, "recording_pairs"),
        Archive(spark, data_dir).channels,
    )


@with_sized_tasks
def channel_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect channels that are added, removed or redefined between a logger's consecutive recordings."""
    archive = Archive(spark, data_dir)
    old, new = F.col("old"), F.col("new")
    return drift.find_definition_changes(archive.recordings, archive.channels).select(
        "file",
        "channel",
        "previous_file",
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("redefined")
        .alias("drift"),
        old["dtype"].alias("old_type"),
        new["dtype"].alias("new_type"),
    )


@with_sized_tasks
def match_renamed_channels(
    spark: SparkSession, data_dir: str, min_score: float = 0.7
) -> DataFrame:
    """Suggest the new name of each watch-list channel that disappeared after a logger update.

    A candidate must start where the old channel ended. It is scored by how closely it follows the old
    channel and by the similarity of their definitions, values, sampling rates and names.
    """
    archive = Archive(spark, data_dir)
    watched_channels = archive.watch_list.names
    return renames.propose_renames(
        archive.recordings,
        archive.channels,
        archive.usable(),
        watched_channels,
        min_score,
    )


@with_sized_tasks
def layout_families(spark: SparkSession, data_dir: str, percent: int = 95) -> DataFrame:
    """Cluster recordings with nearly identical channel sets, so that each cluster can share a schema."""
    return layouts.cluster_layouts(Archive(spark, data_dir).channels, percent)


@with_sized_tasks
def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channel codes that map to different labels in different recordings."""
    return drift.find_label_conflicts(Archive(spark, data_dir).value_labels)


@with_sized_tasks
def catalog_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return integrity violations across headers, channels, labels and samples; empty if the archive is consistent."""
    archive = Archive(spark, data_dir)
    return integrity.find_integrity_violations(
        archive.recordings, archive.channels, archive.value_labels, archive.samples
    )


@with_sized_tasks
def ring_buffer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing recordings from gaps in each logger's file index."""
    return integrity.find_index_gaps(Archive(spark, data_dir).recordings)


@with_sized_tasks
def overlapping_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recordings of the same vehicle that overlap in time and would be double-counted."""
    archive = Archive(spark, data_dir)
    return intervals.find_overlapping_pairs(
        intervals.compute_recording_spans(archive.samples, archive.recordings)
    ).select(
        "file_a",
        "file_b",
        "vehicle",
        F.timestamp_micros("start").alias("overlap_start"),
        F.timestamp_micros("end").alias("overlap_end"),
        (base_name(F.col("file_a")) == base_name(F.col("file_b"))).alias(
            "same_base_name"
        ),
    )
