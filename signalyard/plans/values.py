"""Types, physical values and wide schemas of the archived recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.archive import Archive
from signalyard.functions import names
from signalyard.functions.times import absolute_time
from signalyard.operators import columns, conversion, coverage, dedupe
from signalyard.operators.metadata import with_lineage
from signalyard.session import with_sized_tasks


@with_sized_tasks
def type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the output type of each allow-listed channel per recording, and whether it has a conversion."""
    archive = Archive(spark, data_dir)
    typed_channels = conversion.with_types(
        conversion.select_channels(archive.channels, archive.watch_list.allowed)
    )
    sort_pos = F.row_number().over(Window.partitionBy("file").orderBy("channel"))
    return typed_channels.select(
        "file", "channel", "dtype", "has_conversion", sort_pos.alias("sort_pos")
    )


@with_sized_tasks
def dropped_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the declared channels that are dropped from wide tables, with the reason for each."""
    archive = Archive(spark, data_dir)
    return coverage.dropped_channels(archive.channels, archive.samples)


@with_sized_tasks
def dedupe_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate samples by channel and timestamp, keeping the first and counting the dropped duplicates."""
    return dedupe.dedupe_samples(Archive(spark, data_dir).samples)


@with_sized_tasks
def physical_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the deduplicated samples of all supported channels using each recording's conversions and labels."""
    values = Archive(spark, data_dir).values()
    return dedupe.first_per_instant(
        values, ["dtype", "value_int", "value_float", "value_text"]
    )


@with_sized_tasks
def split_text_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the text channels, and parse any numeric strings as numbers."""
    archive = Archive(spark, data_dir)
    return conversion.parse_numeric_text(
        conversion.get_channel_texts(archive.samples, archive.channels)
    )


@with_sized_tasks
def valid_values_absolute_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid values of allow-listed channels with wall-clock time, vehicle and source file.

    Invalid samples are dropped before deduplication, so a valid duplicate replaces an invalid first sample.
    """
    archive = Archive(spark, data_dir)
    valid_df = conversion.drop_invalid(archive.dated_values(archive.watch_list.allowed))
    deduped_df = with_lineage(
        dedupe.first_per_instant(valid_df, ["start_time", "value_number", "value_text"])
    )
    abs_time = absolute_time(F.col("start_time"), F.col("t")).alias("abs_time")
    return deduped_df.select(
        *dedupe.INSTANT_KEY,
        abs_time,
        "vehicle_id",
        "source_file",
        "value_number",
        "value_text",
    )


@with_sized_tasks
def recording_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each recording's tags, names and human-readable key from its path and header."""
    file, start_time, comment = map(F.col, ["file", "start_time", "header_comment"])
    identity_cols = {
        "base_name": names.base_name(file),
        **names.recording_tag_columns(file, start_time),
        "name_time": names.file_name_timestamp(file),
        "output_name": names.output_name(file),
        "car": names.header_tag(comment),
        "recording_key": names.recording_key(comment, start_time, file),
    }
    return (
        Archive(spark, data_dir)
        .recordings.withColumns(identity_cols)
        .select(file, *identity_cols)
    )


@with_sized_tasks
def recording_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each recording's wide schema: column order, types, label columns and name collisions."""
    archive = Archive(spark, data_dir)
    return columns.infer_recording_columns(
        archive.samples, archive.channels, archive.value_labels
    )


@with_sized_tasks
def fleet_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one wide schema for the whole fleet, widening the types that differ between recordings."""
    archive = Archive(spark, data_dir)
    return columns.infer_fleet_schema(
        columns.get_logged_channels(archive.channels, archive.samples)
    )
