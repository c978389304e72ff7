"""The watch-list of channels that every recording is expected to contain."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from signalyard.operators.bounded import collect_bounded
from signalyard.sources.tables import read_table

MAX_WATCHED_CHANNELS = 10_000


class Watched(NamedTuple):
    """A single watch-list entry. Entries sort by list position."""

    list_pos: int
    channel: str
    allowed: bool


@dataclass(frozen=True)
class WatchList:
    """A watch-list held on the driver, ordered by list position.

    It is treated as configuration: using its names as literals allows predicate pushdown to the
    Parquet scans and avoids cross joining recordings with a watch-list table.
    """

    entries: tuple[Watched, ...]

    @property
    def names(self) -> list[str]:
        return [entry.channel for entry in self.entries]

    @property
    def allowed(self) -> list[str]:
        """The allow-listed channel names, which are staged and analysed by default."""
        return [entry.channel for entry in self.entries if entry.allowed]

    def as_array(self) -> Column:
        """Return all entries as a constant array-of-structs column."""
        entries_json = json.dumps([entry._asdict() for entry in self.entries])
        return F.from_json(
            F.lit(entries_json),
            "array<struct<channel: string, list_pos: int, allowed: boolean>>",
        )


def read_watch_list(spark: SparkSession, data_dir: str) -> WatchList:
    """Read the watch-list from ``data_dir``."""
    df = read_table(spark, data_dir, "watch_list").select(*Watched._fields)
    rows = collect_bounded(df, MAX_WATCHED_CHANNELS, "the watch-list")
    return WatchList(tuple(sorted(Watched(*row) for row in rows)))
