"""Access to the long-format archive in a data directory, and the base views used by most jobs."""

from __future__ import annotations

import copy
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from signalyard.operators.align import align, numeric_columns
from signalyard.operators.conversion import (
    attach_channel_info,
    convert_samples,
    select_channels,
    to_readings,
    filter_usable_samples,
)
from signalyard.operators.metadata import select_headers, with_micros
from signalyard.sources.tables import read_table
from signalyard.sources.watch_list import WatchList, read_watch_list


class Archive:
    """Lazily loads the tables of a data directory.

    Each view takes the channel names to select, or ``None`` for all, and pushes the filter down to the scans.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def recordings(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "recordings")

    @cached_property
    def channels(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "channels")

    @cached_property
    def value_labels(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "value_labels")

    @cached_property
    def samples(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "samples")

    @cached_property
    def watch_list(self) -> WatchList:
        return read_watch_list(self.spark, self.data_dir)

    def with_samples(self, samples: DataFrame) -> Archive:
        """Return a copy with the same catalog but different samples, such as a streaming DataFrame."""
        archive_copy = copy.copy(self)
        archive_copy.samples = samples
        return archive_copy

    def values(
        self, names: Sequence[str] | None = None, per_file: DataFrame | None = None
    ) -> DataFrame:
        """Return all samples of supported channels with their physical values, without deduplication.

        If ``per_file`` is given, its columns are joined in and only its files are kept.
        """
        tables = [
            select_channels(table, names)
            for table in (self.samples, self.channels, self.value_labels)
        ]
        return convert_samples(attach_channel_info(*tables, per_file))

    def dated_values(self, names: Sequence[str] | None = None) -> DataFrame:
        """Return values of recordings that have a header, adding ``vehicle``, ``start_time`` and absolute ``micros``."""
        return with_micros(self.values(names, select_headers(self.recordings)))

    def usable(self, names: Sequence[str] | None = None) -> DataFrame:
        """Return valid samples with a finite numeric value, without deduplication."""
        return filter_usable_samples(self.values(names))

    def dated_usable(self, names: Sequence[str] | None = None) -> DataFrame:
        """Return :meth:`dated_values` filtered to valid samples with a finite numeric value."""
        return filter_usable_samples(self.dated_values(names))

    def readings(self, names: Sequence[str] | None = None) -> DataFrame:
        """Return ``file, channel, t, reading``, keeping the first usable sample per file, channel and ``t``."""
        return to_readings(self.usable(names))

    def aligned_readings(self, names: Sequence[str]) -> DataFrame:
        """Pivot readings to ``file, t`` and one column per channel, null where a channel has no reading."""
        return align(self.usable(names), numeric_columns(names))
