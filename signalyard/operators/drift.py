"""Detect drift in channels, channel definitions and labels between recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.operators.bounded import mark_for_shuffle_reuse, hint_shuffle_join
from signalyard.operators.conversion import with_types
from signalyard.operators.metadata import pair_consecutive_recordings

DEFINITION_COLUMNS = ["kind", "bits", "conv_type", "a", "b"]


def channel_diff(pairs: DataFrame, channels: DataFrame) -> DataFrame:
    """For each pair, return the channels declared in ``file`` but not in ``baseline_file``, ranked by name."""
    declared = channels.select("file", "channel")
    pair_window = Window.partitionBy("pair_id").orderBy("channel")
    return (
        pairs.join(hint_shuffle_join(declared), "file")
        .join(
            hint_shuffle_join(declared.toDF("baseline_file", "channel")),
            ["baseline_file", "channel"],
            "left_anti",
        )
        .select(
            "pair_id",
            "channel",
            "file",
            "baseline_file",
            F.row_number().over(pair_window).alias("sort_pos"),
        )
    )


def column_diff(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Compare two column listings, each with rows of ``key`` and ``channel``.

    Return one row per key with the distinct channel counts ``n_left`` and ``n_right``, and ``lacking``,
    the sorted channels that appear only in ``left``.
    """
    combined = left.select(key, "channel", F.lit(True).alias("is_left")).union(
        right.select(key, "channel", F.lit(False))
    )
    in_left = F.col("in_left")
    in_right = F.col("in_right")
    return (
        combined.groupBy(key, "channel")
        .agg(F.max("is_left").alias("in_left"), (~F.min("is_left")).alias("in_right"))
        .groupBy(key)
        .agg(
            F.count_if(in_left).alias("n_left"),
            F.count_if(in_right).alias("n_right"),
            F.sort_array(F.collect_list(F.when(~in_right, F.col("channel")))).alias(
                "lacking"
            ),
        )
    )


def find_definition_changes(recordings: DataFrame, channels: DataFrame) -> DataFrame:
    """Return ``file, previous_file, channel, old, new`` for each change between a logger's consecutive recordings.

    ``old`` and ``new`` hold the definition and type before and after, or null if the channel is not declared.
    """
    pairs = mark_for_shuffle_reuse(pair_consecutive_recordings(recordings))
    definitions = with_types(channels).select(
        "file", "channel", F.struct(*DEFINITION_COLUMNS, "dtype")
    )
    old = pairs.join(
        hint_shuffle_join(definitions.toDF("previous_file", "channel", "old")),
        "previous_file",
    )
    new = pairs.join(
        hint_shuffle_join(definitions.toDF("file", "channel", "new")), "file"
    )
    return old.join(new, ["file", "previous_file", "channel"], "full").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )


def find_label_conflicts(value_labels: DataFrame) -> DataFrame:
    """Return the labels of every code that has more than one, flagging the most frequent with ``is_usual``."""
    code_key = ["channel", "code"]
    label_counts = value_labels.groupBy(*code_key, "label").agg(
        F.count("*").alias("n_files"), F.min("file").alias("first_file")
    )
    label_counts = mark_for_shuffle_reuse(label_counts)
    conflicts = (
        label_counts.groupBy(*code_key)
        .agg(
            F.count("*").alias("n_labels"),
            F.min(F.struct(-F.col("n_files"), "label"))["label"].alias("usual"),
        )
        .filter("n_labels > 1")
    )
    return label_counts.join(hint_shuffle_join(conflicts), code_key).select(
        *label_counts.columns, (F.col("label") == F.col("usual")).alias("is_usual")
    )
