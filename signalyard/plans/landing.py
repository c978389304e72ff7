"""Reports on the landing folder, read directly from the binary files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.names import header_tag
from signalyard.operators import uploads
from signalyard.session import with_sized_tasks
from signalyard.sources import decode
from signalyard.sources.tables import read_table
from signalyard.sources.watch_list import read_watch_list


def _inspect_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.inspect_files(
        read_table(spark, data_dir, "landing_files").select("path", "content")
    )


def _load_valid_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.filter_valid_files(_inspect_landing_files(spark, data_dir))


@with_sized_tasks
def list_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the recordings in the landing folder, including corrupt ones, and count them per folder."""
    return uploads.list_uploads_by_folder(read_table(spark, data_dir, "landing_files"))


@with_sized_tasks
def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate uploads, and distinct recordings whose output names collide."""
    return uploads.find_duplicate_uploads(read_table(spark, data_dir, "landing_files"))


@with_sized_tasks
def undecodable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the uploads that fail to decode, with the reason, so that they can be requested again."""
    return decode.get_parse_errors(_inspect_landing_files(spark, data_dir))


@with_sized_tasks
def decode_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every valid recording into raw, unconverted samples, without deduplicating timestamps."""
    return decode.decode_samples(read_table(spark, data_dir, "landing_files"))


@with_sized_tasks
def read_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, comment, car name, and group and record counts of every valid recording."""
    car = header_tag(F.col("header_comment")).alias("car")
    return _load_valid_catalog(spark, data_dir).select(
        "path", "start_time", "header_comment", car, "n_groups", "n_records"
    )


@with_sized_tasks
def read_channel_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every channel of the valid recordings with its raw type and conversion rule."""
    return decode.explode_catalog_channels(_load_valid_catalog(spark, data_dir))


@with_sized_tasks
def read_value_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the code-to-label lookup tables from the valid recordings."""
    return decode.explode_catalog_labels(_load_valid_catalog(spark, data_dir))


@with_sized_tasks
def audit_landed_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each valid recording against the watch-list and against its vehicle's earliest recording."""
    watch_list = read_watch_list(spark, data_dir)
    return uploads.audit_catalogs(
        _load_valid_catalog(spark, data_dir), watch_list.names, watch_list.allowed
    )
