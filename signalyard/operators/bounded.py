"""Helpers that limit data movement: size-checked broadcasts and collects, and shuffle reuse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Catalog rows are roughly 200 bytes each, so a broadcast stays below about 100 MB.
BROADCAST_ROWS = 500_000
ROW_BYTES = 200


def has_more_rows(df: DataFrame, rows: int) -> bool:
    """Return whether ``df`` has more than ``rows`` rows. The scan reads no columns and stops early."""
    return len(df.select().offset(rows).take(1)) == 1


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Force a sort-merge join for a side that grows with the data, so it is never auto-broadcast.

    Spark estimates sizes from compressed files, which here are about 1% of the in-memory size.
    Adaptive query execution (AQE) splits skewed keys in the sort-merge join, but only if both sides
    come directly from a shuffle. The no-op coalesce ensures this by discarding this side's known
    output partitioning without moving any data.
    """
    return df.coalesce(2**30).hint("merge")


def broadcast_if_small(df: DataFrame, *size_proxies: DataFrame) -> DataFrame:
    """Hint a broadcast join if a row count confirms that ``df`` is small, and a shuffle join otherwise.

    ``size_proxies`` are DataFrames that together bound the size of ``df`` and are cheaper to count.
    """
    proxy_rows = reduce(
        DataFrame.union, [proxy.select() for proxy in size_proxies or [df]]
    )
    return (
        hint_shuffle_join(df)
        if has_more_rows(proxy_rows, BROADCAST_ROWS)
        else df.hint("broadcast")
    )


def weight_by_text_size(df: DataFrame, text: str) -> DataFrame:
    """Build a size proxy for :func:`broadcast_if_small`, with an extra row per ``ROW_BYTES`` of column ``text``."""
    return df.select(
        F.explode(F.sequence(F.lit(0), F.floor(F.octet_length(text) / ROW_BYTES)))
    )


def prefilter_by_keys(large_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``large_df`` to rows whose ``key`` is in ``keys_df``, without a shuffle. May keep false positives.

    This is only an optimization, so an exact join must follow once the rows are smaller. Only key hashes are
    broadcast, which allows eight times the usual row limit; above that, ``large_df`` is returned unfiltered.
    """
    if has_more_rows(keys_df, 8 * BROADCAST_ROWS):
        return large_df
    key_hashes = keys_df.select(F.xxhash64(key).alias("_wanted")).hint("broadcast")
    return large_df.join(key_hashes, F.xxhash64(key) == F.col("_wanted"), "left_semi")


def mark_for_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Add a pushdown barrier so that a DataFrame read by several plan branches runs its shuffles only once.

    Spark reuses an exchange only if the subplans below it are identical, which per-branch predicate
    pushdown and column pruning prevent. This filter blocks both: it is always true, but is
    non-deterministic and references every column.
    """
    return df.filter(
        (F.spark_partition_id() >= 0) | (F.struct("*").cast("string") == "")
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a DataFrame that should be small, such as a schema. Raise ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"{description} has more than {max_rows} rows")
    return rows
