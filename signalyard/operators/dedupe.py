"""Deduplicate samples by channel and timestamp, keeping the first in record order.

Every shuffle key includes time, so even the longest recording is distributed across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES_KEY = ["file", "channel"]
INSTANT_KEY = [*SERIES_KEY, "t"]

# A channel's samples are shuffled in time buckets of this length, since adjacent samples compress well.
TIME_BUCKET_SECONDS = 16


def first_per_instant(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the sample with the lowest ``seq`` for each channel and timestamp."""
    return samples.groupBy(*INSTANT_KEY).agg(
        *[F.min_by(name, "seq").alias(name) for name in columns]
    )


def dedupe_samples(samples: DataFrame) -> DataFrame:
    """Keep the first sample per channel and timestamp, adding the number of others removed as ``n_dropped``.

    Exact duplicate rows count as one sample. Nearly all timestamps have a single sample, so map-side
    aggregation would save nothing; the rows are shuffled once and sorted once instead.
    """
    value_columns = [name for name in samples.columns if name not in INSTANT_KEY]
    bucket_hash = F.xxhash64(*SERIES_KEY, F.floor(F.col("t") / TIME_BUCKET_SECONDS))
    bucketed = samples.withColumns({"t": F.col("t") + 0.0, "_stretch": bucket_hash})
    seq_desc_window = Window.partitionBy("_stretch", "t", *SERIES_KEY).orderBy(
        F.desc("seq")
    )
    n_later = F.dense_rank().over(seq_desc_window) - 1
    is_first = F.lead("seq").over(seq_desc_window).isNull()
    return (
        bucketed.repartition("_stretch")
        .withColumns({"_n_later": n_later.cast("long"), "_is_first": is_first})
        .filter("_is_first")
        .select(*INSTANT_KEY, *value_columns, F.col("_n_later").alias("n_dropped"))
    )
