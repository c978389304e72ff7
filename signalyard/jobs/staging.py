"""Staging jobs that convert binary recordings to wide Parquet tables.

All jobs here share one plan. Files are triaged and decoded into compact chunks in the tasks that read
them, so raw file content is never shuffled. The chunks are shuffled once, by recording and part, to
spread large files across tasks. Their values are then converted, aligned and written in those partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from signalyard.functions import names
from signalyard.functions.channel_types import is_supported
from signalyard.functions.times import absolute_time
from signalyard.jobs.triage import (
    get_accepted_recordings,
    fail_on_bad_file,
    fail_on_overflow,
    output_id,
    build_status_report,
    triage_files,
    get_typed_channels,
)
from signalyard.operators.bounded import (
    broadcast_if_small,
    mark_for_shuffle_reuse,
    hint_shuffle_join,
    prefilter_by_keys,
)
from signalyard.operators.columns import (
    LEADING_COLUMNS,
    build_dataset_layout,
    layout_literal,
    plan_layouts,
)
from signalyard.operators.conversion import to_conversion_rules, convert_arrays
from signalyard.operators.inventory import get_complete_outputs
from signalyard.schemas import OUTPUT_KEY, TAG_TYPES
from signalyard.sinks.datasets import calendar_columns
from signalyard.sinks.outputs import PART_KEY, write_outputs
from signalyard.sources.decode import explode_chunk_channels, decode_chunks
from signalyard.sources.decoders import Decoder, read_mdf
from signalyard.sources.staged import StagedFolder, read_or_empty
from signalyard.workspace import materialize

RESERVED_NAMES = [OUTPUT_KEY, *TAG_TYPES, "t"]


def _decode_channel_chunks(
    files: DataFrame,
    recordings: DataFrame,
    channels: Sequence[str] | None,
    decoder: Decoder,
    extra_columns: Sequence[str],
) -> DataFrame:
    """Decode the supported channels of accepted recordings into chunks, partitioned by recording and part.

    ``extra_columns`` are joined in from ``recordings``. Chunks of other files are dropped after the
    repartition, so the join does not need to shuffle the chunks again.
    """
    candidate_files = prefilter_by_keys(
        files.select("path", "content"), recordings, "path"
    )
    supported_channels = F.filter(
        "channels", lambda channel: is_supported(channel["kind"])
    )
    decoded = decode_chunks(candidate_files, channels, decoder, wrap_unsigned=True)
    chunks = decoded.withColumns(
        {"channels": supported_channels, "output_id": output_id("path")}
    )
    part = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part")
    return mark_for_shuffle_reuse(chunks.repartition(*PART_KEY)).join(
        broadcast_if_small(recordings.select("output_id", part, *extra_columns)),
        PART_KEY,
    )


def build_records_and_vectors(
    files: DataFrame,
    recordings: DataFrame,
    channels: Sequence[str] | None,
    decoder: Decoder,
    *extra_columns: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the first record per channel group and timestamp, and the converted values of all records.

    Channels in a group share their timestamps, so deduplication runs once per record and the values
    never have to be exploded into individual rows.
    """
    chunks = _decode_channel_chunks(files, recordings, channels, decoder, extra_columns)
    records = (
        chunks.select("*", F.posexplode("t").alias("position", "instant"))
        .groupBy(*PART_KEY, "group_id", F.col("instant").alias("t"), *extra_columns)
        .agg(F.min(F.col("first_record") + F.col("position")).alias("record"))
    )
    return records, convert_arrays(to_conversion_rules(explode_chunk_channels(chunks)))


def _write_with_per_recording_layouts(
    recordings: DataFrame,
    records: DataFrame,
    vectors: DataFrame,
    destination: str,
    constants: Sequence[str],
    time_columns: Sequence[str] = ("t",),
    partition_columns: Sequence[str] = (),
) -> None:
    reserved_names = [OUTPUT_KEY, *partition_columns, *constants, *time_columns]
    layouts = plan_layouts(
        get_typed_channels(recordings, "output_id"), "output_id", reserved_names
    )
    outputs = recordings.join(hint_shuffle_join(layouts), "output_id", "left")
    write_outputs(outputs, records, vectors, destination, constants, time_columns)


def write_tables(
    files: DataFrame,
    recordings: DataFrame,
    destination: str,
    channels: Sequence[str] | None = None,
    decoder: Decoder = read_mdf,
) -> None:
    """Write each accepted recording as a table with tag columns and a row for every timestamp."""
    with_folder = recordings.withColumn(
        "folder", names.output_folder(F.col(OUTPUT_KEY))
    )
    _write_with_per_recording_layouts(
        with_folder,
        *build_records_and_vectors(files, recordings, channels, decoder),
        destination,
        list(TAG_TYPES),
    )


def write_exports(
    files: DataFrame,
    recordings: DataFrame,
    destination: str,
    channels: Sequence[str] | None = None,
    decoder: Decoder = read_mdf,
) -> None:
    """Write accepted recordings without tag columns, keeping only the timestamps of their first channel."""
    with_folder = recordings.withColumns(
        {
            "anchor": F.array_min("channels.group_id"),
            "folder": names.output_folder(F.col(OUTPUT_KEY)),
        }
    )
    records, vectors = build_records_and_vectors(
        files, with_folder, channels, decoder, "anchor"
    )
    is_anchor_timestamp = F.max(F.col("group_id") == F.col("anchor")).over(
        Window.partitionBy(*PART_KEY, "t")
    )
    aligned_records = records.withColumn("on_anchor", is_anchor_timestamp).filter(
        "on_anchor"
    )
    _write_with_per_recording_layouts(
        with_folder, aligned_records, vectors, destination, constants=[]
    )


def write_by_calendar(
    files: DataFrame,
    recordings: DataFrame,
    destination: str,
    channels: Sequence[str] | None = None,
    decoder: Decoder = read_mdf,
) -> None:
    """Write accepted recordings with lineage columns, partitioned by the ``Year`` and ``Month`` of their start time."""
    calendar = calendar_columns(F.col("start_time"))
    lineage = names.lineage_columns(F.col("path"))
    with_folder = recordings.withColumns(
        lineage | {"folder": names.output_folder(F.col(OUTPUT_KEY), **calendar)}
    )

    # If a re-upload starts in a different month, overwrite its output in the old partition with an empty table.
    existing_folders = (
        StagedFolder(files.sparkSession, destination).folders().toDF("stored")
    )
    stale_outputs = (
        with_folder.join(
            hint_shuffle_join(existing_folders),
            names.base_name(F.col("folder")) == names.base_name(F.col("stored")),
        )
        .filter(F.col("folder") != F.col("stored"))
        .withColumns(
            {
                "folder": F.col("stored"),
                "output_id": -1 - F.monotonically_increasing_id(),
            }
        )
        .drop("stored")
    )
    records, vectors = build_records_and_vectors(
        files, recordings, channels, decoder, "start_time"
    )
    with_abs_time = records.withColumn(
        "abs_time", absolute_time(F.col("start_time"), F.col("t"))
    )
    outputs = with_folder.unionByName(materialize(stale_outputs))
    _write_with_per_recording_layouts(
        outputs,
        with_abs_time,
        vectors,
        destination,
        [*TAG_TYPES, *lineage],
        ["t", "abs_time"],
        list(calendar),
    )


def _find_completed_outputs(
    files: DataFrame, destination: str, calendar: bool
) -> DataFrame:
    """Find the complete outputs that ``files`` could replace. Only ``calendar`` requires listing the destination."""
    path = F.col("path")
    folders = files.filter(names.is_recording(path)).select(
        names.output_folder(names.output_name(path))
    )
    staged = StagedFolder(
        files.sparkSession, destination, None if calendar else folders
    )
    return materialize(get_complete_outputs(staged.parts(counts=False)))


def stage(
    files: DataFrame,
    destination: str,
    channels: Sequence[str] | None = None,
    *,
    strict: bool = False,
    skip_overflow: bool = False,
    incremental: bool = False,
    calendar: bool = False,
    only: DataFrame | None = None,
    decoder: Decoder = read_mdf,
) -> DataFrame:
    """Write each valid recording in ``files`` as its own wide table and return the status of every ``.mf4`` file.

    A table has one row per distinct timestamp across all channel groups. Its columns are the four tags,
    ``t``, and each supported, non-empty channel in file order and in its own type, with labels in
    ``NAME__text``. It fully overwrites any table with the same output name. ``channels`` is an optional
    allow-list.

    Unreadable and badly named files are skipped; with ``strict`` they raise ``BadRecordingError`` before
    anything is written. An integer that overflows 64 bits also raises it, unless ``skip_overflow`` is
    set. There is no fallback to an older upload of that file.

    ``incremental`` skips outputs that are complete and come from the same or a later upload, so an
    interrupted run can resume and deliveries can arrive in any order. ``calendar`` partitions tables by
    ``Year`` and ``Month`` and adds ``vehicle_id``, ``source_file`` and ``abs_time`` to every row.
    ``only`` restricts the run to a DataFrame of paths, and ``decoder`` adds support for custom formats.
    """
    finished = (
        _find_completed_outputs(files if only is None else only, destination, calendar)
        if incremental
        else None
    )
    triaged = triage_files(
        files, channels, finished=finished, only=only, decoder=decoder
    )
    if strict:
        fail_on_bad_file(triaged)
    elif not skip_overflow:
        fail_on_overflow(triaged)
    write_fn = write_by_calendar if calendar else write_tables
    write_fn(files, get_accepted_recordings(triaged), destination, channels, decoder)
    return build_status_report(triaged)


def export(
    files: DataFrame,
    destination: str,
    channels: Sequence[str] | None = None,
    decoder: Decoder = read_mdf,
) -> DataFrame:
    """Write each valid recording as a table of only ``t`` and signals, aligned to its first channel's timestamps.

    Samples at other timestamps are dropped. Output names keep their spaces and colons, and file names
    do not need to contain the tag fields.
    """
    triaged = fail_on_overflow(
        triage_files(
            files,
            channels,
            name_of=names.export_name,
            needs_tags=False,
            decoder=decoder,
        )
    )
    write_exports(
        files, get_accepted_recordings(triaged), destination, channels, decoder
    )
    return build_status_report(triaged)


def stage_dataset(
    files: DataFrame,
    destination: str,
    channels: Sequence[str],
    decoder: Decoder = read_mdf,
) -> DataFrame:
    """Stage an allow-list of channels with a single schema, keeping all timestamps, and return the dataset.

    The result is a plain Parquet dataset with one folder per recording and the columns from
    ``build_dataset_layout``. If channel types drift between deliveries, use vehicle tables instead.
    """
    recordings = get_accepted_recordings(
        fail_on_overflow(triage_files(files, channels, decoder=decoder))
    )
    layout = build_dataset_layout(get_typed_channels(recordings), RESERVED_NAMES)
    outputs = recordings.withColumns(
        {
            "folder": names.output_folder(F.col(OUTPUT_KEY)),
            "layout": layout_literal(layout),
        }
    )
    records, vectors = build_records_and_vectors(files, recordings, channels, decoder)
    has_label_column = F.col("channel").isin(
        [column["channel"] for column in layout if column["is_label"]]
    )
    flagged_vectors = vectors.withColumn(
        "is_label", F.col("value_text").isNotNull() & has_label_column
    )
    write_outputs(outputs, records, flagged_vectors, destination, list(TAG_TYPES))

    column_types = (
        {OUTPUT_KEY: "string"}
        | LEADING_COLUMNS
        | {column["stored_name"]: column["dtype"] for column in layout}
    )
    schema = StructType(
        [
            StructField(name, DataType.fromDDL(dtype))
            for name, dtype in column_types.items()
        ]
    )
    return read_or_empty(files.sparkSession, destination, schema)
