"""Trial runs of the write jobs: each writes to a new shared scratch folder and reports on the output.

Use them to preview the result of a batch before writing it permanently with :mod:`signalyard.jobs`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.archive import Archive
from signalyard.functions import names
from signalyard.jobs import (
    archive_export,
    archive_load,
    quarantine,
    retention,
    staging,
    triage,
    vehicle_tables,
    verification,
)
from signalyard.operators.bounded import hint_shuffle_join
from signalyard.operators.drift import column_diff
from signalyard.operators.inventory import (
    get_complete_outputs,
    preview,
    profile_columns,
    explode_part_columns,
)
from signalyard.schemas import ARCHIVE_TABLES, LABEL_SUFFIX, OUTPUT_KEY, TAG_TYPES
from signalyard.session import with_sized_tasks
from signalyard.sources.decoders import DecodedRecording, read_mdf
from signalyard.sources.staged import StagedFolder, read_or_empty
from signalyard.sources.tables import read_table
from signalyard.sources.watch_list import read_watch_list
from signalyard.workspace import materialize, new_scratch_path

# Incremental runs split the uploads into two batches at this time.
SECOND_BATCH_START = datetime(2025, 1, 10, tzinfo=UTC)
# Uploads before this time are treated as deleted from the landing folder.
CLEANUP_CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)
RETENTION_DATES = (datetime(2024, 10, 1, tzinfo=UTC), datetime(2024, 11, 1, tzinfo=UTC))

# MDF signature of a file that the logger never finalized.
UNFINISHED_SIGNATURE = b"UnFinMF "

# The columns that consumers of the allow-listed dataset expect, and the subset that has value labels.
DATASET_CHANNELS = (
    "Speed Cruise OilTemp Pedal Brake Steering Yaw AccelX AccelY Torque Coolant AxleTemp1 AxleTemp2 "
    "WheelLeft WheelRight CruiseSet AirPress1 AirPress2 ClockHour ClockMinute ClockSecond ClockOffset"
).split()
DATASET_LABELS = ["Pedal", "Brake", "CruiseSet"]
PREVIEW_CHANNELS = ("Speed", "Cruise", "OilTemp", "Pedal")

# The columns selected from the merged table with their types, and the source channel of each renamed column.
MERGED_COLUMNS = {
    **dict.fromkeys(["Speed", "speed_lower", "Yaw", "yaw_upper", "OilTemp"], "double"),
    **{"Torque": "bigint", "Odometer": "double", "LoggerTicks": "bigint"},
    **{
        "Pedal": "double",
        "Pedal__text": "string",
        "Brake": "double",
        "Brake__text": "string",
    },
    **dict.fromkeys(["Display", "Marker", "vin_channel"], "string"),
}
RENAMED_CHANNELS = {"speed_lower": "speed", "yaw_upper": "YAW", "vin_channel": "VIN"}


def _read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")


def _split_into_batches(files: DataFrame, split_at: datetime) -> list[DataFrame]:
    is_first_batch = F.col("modification_time") < split_at
    return [files.filter(is_first_batch), files.filter(~is_first_batch)]


def _read_complete_outputs(spark: SparkSession, destination: str) -> DataFrame:
    return get_complete_outputs(StagedFolder(spark, destination).parts())


def _stage_landing_files(spark: SparkSession, data_dir: str) -> StagedFolder:
    destination = new_scratch_path(spark, "staged")
    staging.stage(_read_landing_files(spark, data_dir), destination)
    return StagedFolder(spark, destination)


def _cast_or_null(
    wide_df: DataFrame, columns: Sequence[str], dtype: str
) -> list[Column]:
    """Cast columns of a wide table to ``dtype``, using null for channels that no recording has."""
    return [
        (names.column(name) if name in wide_df.columns else F.lit(None))
        .cast(dtype)
        .alias(name)
        for name in columns
    ]


@with_sized_tasks
def stage_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every current recording with all its channels, and return one row per non-null cell."""
    return (
        _stage_landing_files(spark, data_dir)
        .cells()
        .select(OUTPUT_KEY, *TAG_TYPES, "t", "channel", "value_number", "value_text")
    )


@with_sized_tasks
def stage_allow_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the allow-listed channels as one wide dataset on each recording's full timeline."""
    allowed_channels = read_watch_list(spark, data_dir).allowed
    wide_df = staging.stage_dataset(
        _read_landing_files(spark, data_dir),
        new_scratch_path(spark, "dataset"),
        allowed_channels,
    )
    label_cols = _cast_or_null(
        wide_df, [channel + LABEL_SUFFIX for channel in DATASET_LABELS], "string"
    )
    return wide_df.select(
        OUTPUT_KEY,
        *TAG_TYPES,
        "t",
        *_cast_or_null(wide_df, DATASET_CHANNELS, "double"),
        *label_cols,
    )


def _run_strict_batch(
    batch_name: str, files: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    spark = files.sparkSession
    destination = new_scratch_path(spark, f"strict-{batch_name}")
    failed_path = None
    try:
        staging.stage(files, destination, strict=True, only=only)
    except triage.BadRecordingError as error:
        failed_path = error.path
    succeeded = F.lit(failed_path is None)
    return _read_complete_outputs(spark, destination).agg(
        F.lit(batch_name).alias("batch"),
        (~succeeded).alias("failed"),
        F.lit(failed_path).cast("string").alias("named_path"),
        F.when(succeeded, F.count_if(F.col("n_rows") > 0)).alias("n_outputs"),
        F.when(succeeded, F.coalesce(F.sum("n_rows"), F.lit(0))).alias("n_rows"),
    )


@with_sized_tasks
def stage_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage in strict mode, which fails on bad files: once for ``all`` uploads, once for the ``clean`` ones."""
    files = _read_landing_files(spark, data_dir)
    valid_files = triage.triage_files(files).filter(
        ~triage.is_bad_file_status(F.col("status"))
    )
    return _run_strict_batch("all", files).union(
        _run_strict_batch("clean", files, only=valid_files)
    )


def _stage_with_quarantine(files: DataFrame) -> tuple[str, str]:
    """Stage files, quarantining any that fail, and return the new destination and error table paths."""
    scratch_dir = new_scratch_path(files.sparkSession, "quarantine")
    quarantine.quarantine_failed_files(
        staging.stage(files, f"{scratch_dir}/staged", skip_overflow=True),
        f"{scratch_dir}/errors",
    )
    return f"{scratch_dir}/staged", f"{scratch_dir}/errors"


@with_sized_tasks
def stage_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid recordings, quarantine the rest with a reason, and report the status of each."""
    destination, errors_path = _stage_with_quarantine(
        _read_landing_files(spark, data_dir)
    )
    staged = _read_complete_outputs(spark, destination).withColumn(
        "status", F.lit(triage.STAGED)
    )
    statuses = staged.unionByName(
        quarantine.read_quarantined_files(spark, errors_path), allowMissingColumns=True
    )
    return statuses.select("path", "status", OUTPUT_KEY, "n_rows", "n_values")


def _read_unfinished(content: memoryview) -> DecodedRecording:
    return read_mdf(content, UNFINISHED_SIGNATURE)


@with_sized_tasks
def reprocess_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the unreadable files with a decoder for unfinalized recordings, and report which were recovered."""
    files = _read_landing_files(spark, data_dir)
    destination, errors_path = _stage_with_quarantine(files)
    retried = quarantine.retry_unreadable(
        files, destination, errors_path, _read_unfinished
    )
    status = F.col("status")
    outcome = (
        F.when(triage.is_unreadable_status(status), "unreadable")
        .when(status == triage.STAGED, "recovered")
        .otherwise(status)
    )
    retried_outputs = StagedFolder(
        spark, destination, retried.select(names.output_folder(F.col(OUTPUT_KEY)))
    )
    output_counts = get_complete_outputs(retried_outputs.parts()).select(
        "path", "n_rows", "n_values"
    )
    return retried.select("path", OUTPUT_KEY, outcome.alias("outcome")).join(
        hint_shuffle_join(output_counts), "path", "left"
    )


@with_sized_tasks
def restage_redelivered(
    spark: SparkSession, data_dir: str, split_at: datetime = SECOND_BATCH_START
) -> DataFrame:
    """Stage a second batch on top of the first, and report which outputs were kept, added or replaced."""
    destination = new_scratch_path(spark, "redelivered")
    reports = [
        staging.stage(files, destination)
        for files in _split_into_batches(_read_landing_files(spark, data_dir), split_at)
    ]
    first_outputs, second_outputs = (
        report.filter(F.col("status") == triage.STAGED).select(
            OUTPUT_KEY, F.lit(default_outcome).alias("outcome")
        )
        for report, default_outcome in zip(reports, ["kept", "added"])
    )
    outcome = F.when(F.count("*") > 1, "replaced").otherwise(F.min("outcome"))
    outcomes = (
        first_outputs.union(second_outputs)
        .groupBy(OUTPUT_KEY)
        .agg(outcome.alias("outcome"))
    )
    outputs = (
        _read_complete_outputs(spark, destination)
        .filter("n_rows > 0")
        .join(hint_shuffle_join(outcomes), OUTPUT_KEY)
    )
    return outputs.select(OUTPUT_KEY, "path", "outcome", "n_rows", "n_values")


@with_sized_tasks
def stage_calendar_partitions(
    spark: SparkSession, data_dir: str, split_at: datetime = SECOND_BATCH_START
) -> DataFrame:
    """Stage the current recordings into Year and Month partitions in two batches, and summarise each recording."""
    destination = new_scratch_path(spark, "calendar")
    files = _read_landing_files(spark, data_dir)
    accepted = triage.get_accepted_recordings(triage.triage_files(files))
    is_first_batch = F.timestamp_micros("modified") < split_at
    for recordings in (
        accepted.filter(is_first_batch),
        accepted.filter(~is_first_batch),
    ):
        staging.write_by_calendar(files, recordings, destination)

    key_schema = f"{OUTPUT_KEY} string, Year int, Month int, vehicle_id string, source_file string"
    rows = read_or_empty(spark, destination, f"{key_schema}, abs_time timestamp")
    return rows.groupBy(*rows.columns[:-1]).agg(
        F.count("*").alias("n_rows"),
        F.min("abs_time").alias("first_time"),
        F.max("abs_time").alias("last_time"),
    )


@with_sized_tasks
def merge_vehicle_tables(
    spark: SparkSession, data_dir: str, split_at: datetime = SECOND_BATCH_START
) -> DataFrame:
    """Merge two batches into one allow-listed table per vehicle, and summarise each column's numeric values."""
    destination = new_scratch_path(spark, "vehicles")
    allowed_channels = read_watch_list(spark, data_dir).allowed
    for files in _split_into_batches(_read_landing_files(spark, data_dir), split_at):
        vehicle_tables.merge_delivery(files, destination, allowed_channels)

    tables = StagedFolder(spark, destination)
    vehicle = F.col("VIN").alias("vehicle")
    value = F.col("value_number")
    row_counts = tables.parts().groupBy(vehicle).agg(F.sum("n_rows").alias("n_rows"))
    channel_stats = (
        tables.cells()
        .filter(value.isNotNull())
        .groupBy(vehicle, "channel")
        .agg(
            F.count_distinct(OUTPUT_KEY).alias("n_recordings"),
            F.count("*").alias("n_values"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.sum(value).alias("sum_value"),
        )
    )
    return channel_stats.join(hint_shuffle_join(row_counts), "vehicle").select(
        "vehicle", "channel", "n_rows", *channel_stats.columns[2:]
    )


@with_sized_tasks
def export_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each recording's signals aligned to its first channel, and return one row per non-null cell."""
    destination = new_scratch_path(spark, "export")
    staging.export(_read_landing_files(spark, data_dir), destination)
    cells = StagedFolder(spark, destination).cells()
    return cells.select(
        F.col(OUTPUT_KEY).alias("export_name"),
        "t",
        "channel",
        "value_number",
        "value_text",
    )


@with_sized_tasks
def read_staged_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read staged recordings with differing schemas as one table, and profile its columns."""
    staged = _stage_landing_files(spark, data_dir)
    layout = staged.merged_layout()
    return profile_columns(staged.read_as(layout), layout, staged.whole_parts)


@with_sized_tasks
def query_merged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select columns from the merged wide table of all staged recordings, widening types that have drifted."""
    channel_by_column = {
        name: RENAMED_CHANNELS.get(name, name.removesuffix(LABEL_SUFFIX))
        for name in MERGED_COLUMNS
    }
    staged = _stage_landing_files(spark, data_dir)
    layout = staged.merged_layout(list(channel_by_column.values()))
    stored_columns = {
        (entry["channel"], entry["is_label"]): names.column(entry["stored_name"])
        for entry in layout
    }
    columns = [
        stored_columns.get(
            (channel_by_column[name], name.endswith(LABEL_SUFFIX)), F.lit(None)
        )
        .try_cast(dtype)
        .alias(name)
        for name, dtype in MERGED_COLUMNS.items()
    ]
    return staged.read_as(layout).select(OUTPUT_KEY, *TAG_TYPES, "t", *columns)


@with_sized_tasks
def staged_column_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the channels, rows and values of each staged table to measure its width and sparsity."""
    outputs = get_complete_outputs(_stage_landing_files(spark, data_dir).parts())
    fill_ratio = F.try_divide("n_values", F.col("n_rows") * F.col("n_channels")).alias(
        "filled_share"
    )
    return outputs.select(OUTPUT_KEY, "n_channels", "n_rows", "n_values", fill_ratio)


@with_sized_tasks
def compare_staged_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, per vehicle, the exported channels that are missing from its latest staged recording."""
    scratch_dir = new_scratch_path(spark, "compared")
    files = _read_landing_files(spark, data_dir)
    accepted = triage.get_accepted_recordings(triage.triage_files(files))
    staging.write_tables(files, accepted, f"{scratch_dir}/staged")
    staging.write_exports(files, accepted, f"{scratch_dir}/exported")

    vehicle = names.filename_field(F.col("path")).alias("vehicle")
    staged = materialize(
        StagedFolder(spark, f"{scratch_dir}/staged").parts(counts=False)
    )
    latest = staged.groupBy(vehicle).agg(
        F.max_by(OUTPUT_KEY, F.struct("started", "path")).alias(OUTPUT_KEY)
    )
    exported = explode_part_columns(
        StagedFolder(spark, f"{scratch_dir}/exported").parts(counts=False)
    ).select(vehicle, "channel")
    diff_df = column_diff(
        exported,
        explode_part_columns(staged).join(hint_shuffle_join(latest), OUTPUT_KEY),
        "vehicle",
    )
    return latest.join(hint_shuffle_join(diff_df), "vehicle", "left").select(
        "vehicle",
        OUTPUT_KEY,
        F.coalesce("n_left", F.lit(0)).alias("n_exported"),
        F.coalesce("n_right", F.lit(0)).alias("n_staged"),
        F.coalesce("lacking", F.array()).alias("lacking"),
    )


@with_sized_tasks
def diff_written_datasets(
    spark: SparkSession, data_dir: str, split_at: datetime = SECOND_BATCH_START
) -> DataFrame:
    """Export the first batch and stage the second, then compare the two datasets' channels and types."""
    scratch_dir, (first_batch, second_batch) = new_scratch_path(
        spark, "diffed"
    ), _split_into_batches(_read_landing_files(spark, data_dir), split_at)
    staging.export(first_batch, f"{scratch_dir}/left")
    staging.stage(second_batch, f"{scratch_dir}/right")
    return verification.diff_datasets(
        spark, f"{scratch_dir}/left", f"{scratch_dir}/right"
    )


@with_sized_tasks
def reconcile_staged(
    spark: SparkSession,
    data_dir: str,
    staged_until: datetime = SECOND_BATCH_START,
    landed_from: datetime = CLEANUP_CUTOFF,
) -> DataFrame:
    """Reconcile an earlier run's outputs, value by value, with the uploads still in the landing folder."""
    files = _read_landing_files(spark, data_dir)
    destination = new_scratch_path(spark, "staged")
    staging.stage(_split_into_batches(files, staged_until)[0], destination)
    return verification.reconcile(
        _split_into_batches(files, landed_from)[1], destination
    )


@with_sized_tasks
def preview_staged(
    spark: SparkSession,
    data_dir: str,
    channels: Sequence[str] = PREVIEW_CHANNELS,
    rows: int = 1000,
) -> DataFrame:
    """Return the first rows of the staged dataset in a deterministic order."""
    staged = _stage_landing_files(spark, data_dir)
    wide_df = staged.merged(channels, text=False)
    return preview(
        wide_df.select(
            OUTPUT_KEY, *TAG_TYPES, "t", *_cast_or_null(wide_df, channels, "double")
        ),
        staged.whole_parts,
        rows,
    )


def _count_rows_per_file(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count the rows per file in each of the four archive tables."""
    tables = [
        archive_load.open_archive_table(spark, archive_dir, table).read()
        for table in ARCHIVE_TABLES
    ]
    rows = reduce(
        DataFrame.union,
        [
            table.select("file", F.lit(index).alias("table"))
            for index, table in enumerate(tables)
        ],
    )
    count_columns = enumerate(["n_headers", "n_channels", "n_labels", "n_samples"])
    return rows.groupBy("file").agg(
        *[
            F.count_if(F.col("table") == index).alias(name)
            for index, name in count_columns
        ]
    )


@with_sized_tasks
def load_archive(
    spark: SparkSession, data_dir: str, split_at: datetime = SECOND_BATCH_START
) -> DataFrame:
    """Load two overlapping batches into a copy of the archive, and count each file's rows per table."""
    archive_dir = new_scratch_path(spark, "archive")
    files = _read_landing_files(spark, data_dir)
    archive_load.copy_archive(spark, data_dir, archive_dir)
    archive_load.load_files(_split_into_batches(files, split_at)[0], archive_dir)
    loaded = archive_load.load_files(files, archive_dir).withColumn(
        "loaded", F.lit(True)
    )
    return loaded.join(
        hint_shuffle_join(_count_rows_per_file(spark, archive_dir)), "file", "right"
    ).fillna(False)


@with_sized_tasks
def expire_archive(
    spark: SparkSession, data_dir: str, cut_offs: Sequence[datetime] = RETENTION_DATES
) -> DataFrame:
    """Apply retention cutoffs to a copy of the archive, and count each file's rows in the live and cold tiers."""
    scratch_dir = new_scratch_path(spark, "tiers")
    archive_load.copy_archive(spark, data_dir, f"{scratch_dir}/live")
    for cut_off in cut_offs:
        retention.expire_recordings(
            spark, f"{scratch_dir}/live", f"{scratch_dir}/cold", cut_off
        )

    def summarise_tier(tier: str) -> DataFrame:
        counts = _count_rows_per_file(spark, f"{scratch_dir}/{tier}")
        with_end_times = counts.join(
            hint_shuffle_join(
                retention.get_recording_end_times(spark, f"{scratch_dir}/{tier}")
            ),
            "file",
            "left",
        )
        return with_end_times.select(
            "file", F.lit(tier).alias("tier"), "end_time", *counts.columns[1:]
        )

    return summarise_tier("live").union(summarise_tier("cold"))


@with_sized_tasks
def publish_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's allow-listed channels as wide tables by Year and Month, and report each recording's status."""
    destination = new_scratch_path(spark, "published")
    archive = Archive(spark, data_dir)
    statuses = archive_export.publish_archive(
        archive, destination, archive.watch_list.allowed
    )
    rows = read_or_empty(
        spark,
        destination,
        f"{OUTPUT_KEY} string, Year int, Month int, VIN string, t double",
    )
    output_stats = rows.groupBy(
        *rows.columns[:-1], F.lit(archive_export.PUBLISHED).alias("status")
    ).agg(
        F.count("*").alias("n_rows"),
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
    )
    return statuses.join(
        hint_shuffle_join(output_stats), [OUTPUT_KEY, "status"], "left"
    )
