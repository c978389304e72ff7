"""Pre-staging audits of files in the landing folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions import names
from signalyard.functions.channel_types import is_converted
from signalyard.operators.bounded import hint_shuffle_join
from signalyard.operators.coverage import coverage_columns
from signalyard.workspace import materialize


def list_uploads_by_folder(files: DataFrame) -> DataFrame:
    """List each ``.mf4`` file with its folder, vehicle and the folder's recording count, without reading content."""
    path = F.col("path")
    uploads = files.filter(names.is_recording(path)).select(
        path,
        names.folder_name(path).alias("folder"),
        names.base_name(path).alias("base_name"),
        names.vehicle_from_path(path).alias("vehicle_id"),
        "length",
        "modification_time",
    )
    folder_counts = uploads.groupBy("folder").agg(F.count("*").alias("n_in_folder"))
    return uploads.join(hint_shuffle_join(folder_counts), "folder").select(
        *uploads.columns, "n_in_folder"
    )


def find_duplicate_uploads(files: DataFrame) -> DataFrame:
    """Return the non-empty ``.mf4`` files with duplicate content or a duplicate output name.

    Content is read once and only its SHA-256 digest is shuffled.
    """
    path = F.col("path")
    uploads = materialize(
        files.filter(names.is_recording(path) & (F.length("content") > 0)).select(
            path,
            "modification_time",
            names.output_name(path).alias("output_name"),
            F.sha2("content", 256).alias("digest"),
        )
    )
    digest_stats = uploads.groupBy("digest").agg(
        F.count("*").alias("n_same_content"),
        F.min(F.struct("modification_time", path))["path"].alias("original_path"),
    )
    name_stats = uploads.groupBy("output_name").agg(
        F.count("*").alias("n_same_name"),
        (F.min("digest") != F.max("digest")).alias("name_conflict"),
    )
    return (
        uploads.join(hint_shuffle_join(digest_stats), "digest")
        .join(hint_shuffle_join(name_stats), "output_name")
        .filter("n_same_content > 1 OR n_same_name > 1")
        .select(
            path,
            "output_name",
            "n_same_content",
            "n_same_name",
            "original_path",
            "name_conflict",
        )
    )


def audit_catalogs(
    catalog: DataFrame, watched_channels: Sequence[str], allowed_channels: Sequence[str]
) -> DataFrame:
    """Report the channel count, watch-list coverage, conversion count and new channels of each valid file.

    ``added`` lists the channels that are absent from the vehicle's earliest recording, ``baseline_path``.
    """

    def is_allowed_and_converted(channel: Column) -> Column:
        has_conversion = is_converted(
            channel["conv_type"], channel["kind"], channel["a"]
        )
        return channel["channel"].isin(list(allowed_channels)) & has_conversion

    files = materialize(
        catalog.select(
            "path",
            "start_time",
            names.filename_field(F.col("path")).alias("vehicle"),
            F.sort_array("channels.channel").alias("declared"),
            F.size(F.filter("channels", is_allowed_and_converted))
            .cast("long")
            .alias("n_converted"),
        )
    )
    earliest_recording = F.min_by(
        F.struct("path", "declared"), F.struct("start_time", "path")
    )
    return (
        files.join(
            hint_shuffle_join(
                files.groupBy("vehicle").agg(earliest_recording.alias("baseline"))
            ),
            "vehicle",
        )
        .withColumns(coverage_columns(F.col("declared"), watched_channels))
        .select(
            "path",
            F.size("declared").cast("long").alias("n_channels"),
            "n_present",
            "n_missing",
            "missing",
            "n_converted",
            F.col("baseline.path").alias("baseline_path"),
            F.array_except("declared", "baseline.declared").alias("added"),
        )
    )
