"""Streaming jobs that process newly ingested files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalyard.functions import names
from signalyard.functions.values import is_finite
from signalyard.jobs.quarantine import quarantine_failed_files
from signalyard.jobs.staging import stage
from signalyard.operators.bounded import hint_shuffle_join
from signalyard.operators.conversion import to_conversion_rules, convert_arrays
from signalyard.sinks.datasets import append_batch
from signalyard.sources import decode
from signalyard.sources.watch_list import WatchList
from signalyard.streaming.runner import Schedule

ALERT_SCHEMA = "path string, channel string, reason string, vehicle string, list_pos int, allowed boolean"


def stage_continuously(
    files: DataFrame,
    schedule: Schedule,
    destination: str,
    error_table: str,
    channels: Sequence[str] | None = None,
) -> StreamingQuery:
    """Stage recordings as they arrive. Invalid files and late, older uploads never overwrite staged data."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_failed_files(
            stage(
                batch_df, destination, channels, skip_overflow=True, incremental=True
            ),
            error_table,
            batch_id,
        )

    return schedule.start(files, process_batch)


def watch_list_alerts(files: DataFrame, watch_list: WatchList) -> DataFrame:
    """Return one row per valid file and watch-list channel that is ``missing``, ``empty`` or ``unusable`` in it."""
    files = files.select("path", "content")
    sample_counts = F.map_from_arrays("channels.channel", "channels.n_samples")
    n_samples = F.try_element_at("sample_counts", F.col("channel"))
    candidate_alerts = (
        decode.filter_valid_files(decode.inspect_files(files))
        .select(
            "path",
            sample_counts.alias("sample_counts"),
            F.inline(watch_list.as_array()),
        )
        .select(
            "path",
            "channel",
            F.when(n_samples.isNull(), "missing")
            .when(n_samples == 0, "empty")
            .otherwise("unusable")
            .alias("reason"),
            names.filename_field(F.col("path")).alias("vehicle"),
            "list_pos",
            "allowed",
        )
    )
    watched_chunks = to_conversion_rules(
        decode.explode_chunk_channels(
            decode.decode_chunks(files, watch_list.names, wrap_unsigned=True)
        )
    )
    # Only the presence of a numeric value matters, so convert to double to avoid overflow.
    numeric_chunks = convert_arrays(
        watched_chunks.filter(F.col("dtype") != "string").withColumn(
            "dtype", F.lit("double")
        )
    )
    has_reading = F.exists(
        F.arrays_zip("value_float", "is_valid"),
        lambda sample: sample.is_valid & is_finite(sample.value_float),
    )
    usable_channels = (
        numeric_chunks.filter(has_reading).select("path", "channel").distinct()
    )
    return candidate_alerts.join(
        hint_shuffle_join(usable_channels), ["path", "channel"], "left_anti"
    )


def raise_alerts(
    files: DataFrame, schedule: Schedule, watch_list: WatchList, alert_table: str
) -> StreamingQuery:
    """Append the :func:`watch_list_alerts` of each recording to ``alert_table`` as soon as it arrives."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(watch_list_alerts(batch_df, watch_list), alert_table, batch_id)

    return schedule.start(files, process_batch)
