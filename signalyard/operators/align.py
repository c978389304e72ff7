"""Pivot channels with different sample rates into a wide table, aligned on exact timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.operators.conversion import drop_empty_channels, drop_unsupported
from signalyard.schemas import LABEL_SUFFIX


class WideColumn(NamedTuple):
    """A wide-table column: ``value`` evaluated on the first sample of ``channel`` at each timestamp."""

    name: str
    channel: str | Column
    value: Column


def numeric_columns(channels: Sequence[str]) -> list[WideColumn]:
    """Build wide columns for the numeric values of channels, as doubles."""
    return [WideColumn(channel, channel, F.col("value_number")) for channel in channels]


def text_columns(channels: Sequence[str]) -> list[WideColumn]:
    """Build wide columns for the string values of text channels."""
    return [WideColumn(channel, channel, F.col("value_text")) for channel in channels]


def label_columns(channels: Sequence[str]) -> list[WideColumn]:
    """Build the label columns for channels that have both numeric values and labels."""
    return [
        WideColumn(channel + LABEL_SUFFIX, channel, F.col("value_text"))
        for channel in channels
    ]


def align(
    values: DataFrame,
    columns: Sequence[WideColumn],
    timeline: DataFrame | None = None,
    keys: Sequence[str] = ("file",),
) -> DataFrame:
    """Pivot to one row per recording (identified by ``keys``) and timestamp, with nulls for missing samples.

    This is a full outer join of all channels on exact timestamp, implemented as a single aggregation that
    also deduplicates samples. ``timeline`` optionally supplies extra timestamps that must get a row.
    """
    if timeline is not None:
        values = values.unionByName(
            timeline.select(*keys, "t"), allowMissingColumns=True
        )
    agg_exprs = [
        F.min_by(
            column.value, F.when(F.col("channel") == column.channel, F.col("seq"))
        ).alias(column.name)
        for column in columns
    ]
    return (
        values.groupBy(*keys, "t").agg(*agg_exprs)
        if agg_exprs
        else values.select(*keys, "t").distinct()
    )


def align_to_channel(
    values: DataFrame, columns: Sequence[WideColumn], anchor: str | Column
) -> DataFrame:
    """Like :func:`align`, but keep only the timestamps at which the ``anchor`` channel has a sample."""
    anchor_flag = WideColumn("_on_anchor", anchor, F.lit(True))
    return (
        align(values, [*columns, anchor_flag])
        .filter(anchor_flag.name)
        .drop(anchor_flag.name)
    )


def get_default_anchor_channels(channels: DataFrame, samples: DataFrame) -> DataFrame:
    """Return ``file, anchor``, where the anchor is each recording's first supported channel that has samples."""
    logged_channels = drop_empty_channels(drop_unsupported(channels), samples)
    return logged_channels.groupBy("file").agg(
        F.min(F.struct("ordinal", "channel"))["channel"].alias("anchor")
    )
