"""Maintain one wide table per vehicle, evolving its schema with each delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions import names
from signalyard.jobs.staging import RESERVED_NAMES, build_records_and_vectors
from signalyard.jobs.triage import (
    get_accepted_recordings,
    fail_on_overflow,
    build_status_report,
    triage_files,
    get_typed_channels,
)
from signalyard.operators.bounded import hint_shuffle_join
from signalyard.operators.columns import plan_layouts, widen_channel_types
from signalyard.operators.inventory import (
    to_channel_definitions,
    get_complete_outputs,
    explode_part_columns,
)
from signalyard.schemas import OUTPUT_KEY, TAG_TYPES
from signalyard.sinks.outputs import cast_parts, write_outputs
from signalyard.sources.decoders import Decoder, read_mdf
from signalyard.sources.staged import StagedFolder
from signalyard.workspace import materialize


def _drop_layout_positions(layout: Column) -> Column:
    return F.transform(layout, lambda column: column.dropFields("position"))


def merge_delivery(
    files: DataFrame,
    destination: str,
    channels: Sequence[str] | None = None,
    decoder: Decoder = read_mdf,
) -> DataFrame:
    """Upsert the valid recordings in ``files`` into the ``vehicle=<name>`` tables under ``destination``.

    A recording replaces an earlier upload with the same output name, and the merge is idempotent. New
    channels are added as columns without backfilling older recordings. When a type is widened, older
    recordings with that column are rewritten, so a table stays readable with Parquet schema merging.
    """
    vehicle = names.filename_field(F.col("path"))
    affected_partitions = files.filter(names.is_recording(F.col("path"))).select(
        names.partition_folder("vehicle", vehicle)
    )
    existing_parts = materialize(
        StagedFolder(files.sparkSession, destination, affected_partitions).parts(
            counts=False
        )
    )
    triaged = fail_on_overflow(
        triage_files(
            files,
            channels,
            finished=materialize(get_complete_outputs(existing_parts)),
            decoder=decoder,
        )
    )
    recordings = get_accepted_recordings(triaged).withColumns(
        {
            "vehicle": vehicle,
            "folder": names.output_folder(F.col(OUTPUT_KEY), vehicle=vehicle),
        }
    )

    # Order existing columns first so that they keep their names if a new channel's name collides.
    channel_defs = to_channel_definitions(
        explode_part_columns(existing_parts)
    ).withColumn("ordinal", F.col("ordinal") - 2**30)
    channel_defs = channel_defs.union(
        get_typed_channels(recordings, "path").select(*channel_defs.columns)
    )
    widened_defs = widen_channel_types(
        channel_defs.withColumn("vehicle", vehicle), "vehicle"
    )
    layouts = materialize(
        plan_layouts(widened_defs, "vehicle", ["vehicle", *RESERVED_NAMES])
    )

    parts_to_widen = (
        existing_parts.join(
            hint_shuffle_join(recordings.select("folder")), "folder", "left_anti"
        )
        .select(
            "file",
            vehicle.alias("vehicle"),
            _drop_layout_positions(F.col("layout")).alias("stored"),
        )
        .join(hint_shuffle_join(layouts), "vehicle")
        .filter(
            F.size(F.array_except("stored", _drop_layout_positions(F.col("layout"))))
            > 0
        )
    )
    cast_parts(parts_to_widen, destination)
    outputs = recordings.join(hint_shuffle_join(layouts), "vehicle", "left")
    write_outputs(
        outputs,
        *build_records_and_vectors(files, recordings, channels, decoder),
        destination,
        list(TAG_TYPES),
    )
    return build_status_report(triaged)
