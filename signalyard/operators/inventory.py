"""Summarise the contents of a destination from its part file metadata."""

from __future__ import annotations

import math
from itertools import accumulate, groupby

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from signalyard.functions.names import quoted
from signalyard.operators.bounded import collect_bounded, broadcast_if_small
from signalyard.schemas import OUTPUT_KEY, TAG_TYPES
from signalyard.workspace import materialize

# Columns are profiled in the same scan of a merged table if their output counts are within this factor.
RARITY_FACTOR = 16
COLUMNS_PER_PASS = 500


def summarize_outputs(parts: DataFrame) -> DataFrame:
    """Return one row per output, with ``is_complete`` true if all parts are present, readable and from one upload.

    Each row has that upload's ``path``, ``modified`` and ``started``, plus the tags, ``n_channels``,
    ``n_rows`` and ``n_values``.
    """
    source = F.struct(OUTPUT_KEY, "path", "modified", "started", "n_parts")
    part_number = F.regexp_extract("file", r"-(\d+)\.parquet\z", 1).try_cast("int")
    return (
        parts.groupBy("folder")
        .agg(
            F.min(source).alias("source"),
            F.max(source).alias("other_source"),
            F.count_if(part_number < F.col("n_parts")).alias("n_found"),
            F.every(F.col("path").isNotNull()).alias("is_readable"),
            *[F.max(name).alias(name) for name in TAG_TYPES],
            F.max(F.size(F.array_distinct("layout.channel")))
            .cast("long")
            .alias("n_channels"),
            F.sum("n_rows").alias("n_rows"),
            F.sum(
                F.aggregate(
                    "filled", F.lit(0).cast("long"), lambda total, count: total + count
                )
            ).alias("n_values"),
        )
        .withColumn(
            "is_complete",
            F.expr(
                "is_readable and source = other_source and n_found = source.n_parts"
            ),
        )
        .select(
            "folder",
            "source.*",
            *TAG_TYPES,
            "n_channels",
            "n_rows",
            "n_values",
            "is_complete",
        )
    )


def get_complete_outputs(parts: DataFrame) -> DataFrame:
    """Return only the complete outputs from :func:`summarize_outputs`."""
    return summarize_outputs(parts).filter("is_complete").drop("is_complete")


def explode_part_columns(parts: DataFrame) -> DataFrame:
    """Explode each part's layout into one row per column."""
    return parts.select("folder", OUTPUT_KEY, "path", F.inline("layout"))


def to_channel_definitions(columns: DataFrame) -> DataFrame:
    """Convert stored columns to channel definitions, so their types can be widened together with new ones."""
    return columns.select(
        "path",
        "channel",
        F.col("position").alias("ordinal"),
        F.when(~F.col("is_label"), F.col("dtype")).alias("dtype"),
        F.col("is_label").alias("has_labels"),
    )


def _filled(wide: DataFrame, names: list[str]) -> tuple[int, dict[str, int]]:
    """Return the row count and the non-null count of each named column."""
    n_rows, *counts = wide.selectExpr(
        "count(*)", *(f"count({quoted(name)})" for name in names)
    ).first()
    return n_rows, dict(zip(names, counts))


def _batch_channels_by_frequency(channel_stats: list[Row]) -> list[list[str]]:
    """Batch channels of similar frequency, most common first. Channels from one output tend to share a batch."""
    max_recordings = max((row.n_recordings for row in channel_stats), default=1)

    def get_rarity_tier(row: Row) -> int:
        return int(math.log(max_recordings / row.n_recordings, RARITY_FACTOR))

    sorted_stats = sorted(
        channel_stats,
        key=lambda row: (get_rarity_tier(row), row.least_folder_hash, row.channel),
    )
    tiers = [
        [row.channel for row in rows]
        for _, rows in groupby(sorted_stats, get_rarity_tier)
    ]
    return [
        tier[start : start + COLUMNS_PER_PASS]
        for tier in tiers
        for start in range(0, len(tier), COLUMNS_PER_PASS)
    ] or [[]]


def profile_columns(wide: DataFrame, layout: list[dict], parts: DataFrame) -> DataFrame:
    """Return the merged type, recording count, and non-null and null counts for each channel of a merged table.

    Most of a fleet's columns come from a small fraction of very wide recordings, so the table is scanned in a few
    passes: common columns across all outputs, and rare columns only in the outputs that contain any of them.
    """
    stored_names = {
        entry["channel"]: entry["stored_name"]
        for entry in layout
        if not entry["is_label"]
    }
    output_channels = (
        explode_part_columns(parts)
        .filter(~F.col("is_label"))
        .select("channel", OUTPUT_KEY, "folder")
    )
    usage_aggs = F.count("*").alias("n_recordings"), F.min(F.xxhash64("folder")).alias(
        "least_folder_hash"
    )
    channel_stats = collect_bounded(
        output_channels.distinct().groupBy("channel").agg(*usage_aggs),
        len(stored_names),
        "the list of channels",
    )
    n_recordings = {row.channel: row.n_recordings for row in channel_stats}
    common_channels, *rare_batches = _batch_channels_by_frequency(channel_stats)
    n_rows, non_null_counts = _filled(
        wide, [stored_names[channel] for channel in common_channels]
    )

    pass_assignments = [
        (channel, pass_index)
        for pass_index, channels in enumerate(rare_batches)
        for channel in channels
    ]
    passes = wide.sparkSession.createDataFrame(
        pass_assignments, "channel string, pass int"
    )
    outputs_by_pass = materialize(
        output_channels.join(passes.hint("broadcast"), "channel")
        .select("pass", OUTPUT_KEY)
        .distinct()
    )
    for pass_index, channels in enumerate(rare_batches):
        # The table is partitioned by output, so this join also lets Spark prune the other partitions.
        pruned = wide.join(
            broadcast_if_small(outputs_by_pass.filter(F.col("pass") == pass_index)),
            OUTPUT_KEY,
            "left_semi",
        )
        non_null_counts |= _filled(
            pruned, [stored_names[channel] for channel in channels]
        )[1]
    dtypes = dict(wide.dtypes)
    rows = [
        (
            channel,
            dtypes[name],
            n_recordings[channel],
            non_null_counts[name],
            n_rows - non_null_counts[name],
        )
        for channel, name in stored_names.items()
    ]
    schema = "channel string, merged_type string, n_recordings bigint, n_filled bigint, n_null bigint"
    return wide.sparkSession.createDataFrame(rows, schema)


def preview(wide: DataFrame, parts: DataFrame, rows: int) -> DataFrame:
    """Return the first ``rows`` rows of staged data by output name and time, numbered from 1 in ``row_no``.

    The row counts in ``parts`` determine which outputs are needed, and only those are read.
    """
    first_parts = (
        parts.filter("n_rows > 0")
        .select(OUTPUT_KEY, "n_rows")
        .orderBy(OUTPUT_KEY)
        .limit(rows)
        .collect()
    )
    running_totals = accumulate(part.n_rows for part in first_parts)
    required_outputs = {
        part[OUTPUT_KEY]
        for part, total in zip(first_parts, running_totals)
        if total - part.n_rows < rows
    }
    row_no = F.row_number().over(Window.orderBy(OUTPUT_KEY, "t")).alias("row_no")
    return (
        wide.filter(F.col(OUTPUT_KEY).isin(required_outputs))
        .orderBy(OUTPUT_KEY, "t")
        .limit(rows)
        .select(row_no, "*")
    )
