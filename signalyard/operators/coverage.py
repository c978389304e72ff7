"""Report which channels are present in or missing from each recording."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.channel_types import is_supported
from signalyard.functions.times import utc_month
from signalyard.operators.bounded import broadcast_if_small, hint_shuffle_join
from signalyard.operators.conversion import select_channels
from signalyard.operators.dedupe import SERIES_KEY
from signalyard.operators.metadata import with_vehicle
from signalyard.workspace import materialize


def _name_array(names: Sequence[str]) -> Column:
    return F.lit(list(names)).cast("array<string>")


def coverage_columns(declared: Column, wanted: Sequence[str]) -> dict[str, Column]:
    """Build columns listing and counting the ``wanted`` names present in and missing from ``declared``, in order."""
    declared = F.coalesce(declared, _name_array([]))
    present = F.array_intersect(_name_array(wanted), declared)
    missing = F.array_except(_name_array(wanted), declared)
    return {
        "n_wanted": F.lit(len(wanted)).cast("long"),
        "n_present": F.size(present).cast("long"),
        "n_missing": F.size(missing).cast("long"),
        "present": present,
        "missing": missing,
    }


def coverage_summary(
    recordings: DataFrame, channels: DataFrame, wanted: Sequence[str]
) -> DataFrame:
    """Compute :func:`coverage_columns` for every recording; channels without samples count as present."""
    declared = (
        select_channels(channels, wanted)
        .groupBy("file")
        .agg(F.collect_set("channel").alias("declared"))
    )
    return (
        recordings.select("file")
        .join(hint_shuffle_join(declared), "file", "left")
        .withColumns(coverage_columns(F.col("declared"), wanted))
        .drop("declared")
    )


def coverage_rollup(
    recordings: DataFrame,
    channels: DataFrame,
    usable_samples: DataFrame,
    wanted: Sequence[str],
) -> DataFrame:
    """Count the recordings where each wanted channel is declared and usable, by fleet, vehicle and vehicle-month.

    ``usable_samples`` holds the usable samples of the wanted channels. Rolled-up dimensions are set to ``*``.
    """
    recording_dims = with_vehicle(recordings).select(
        "file", "vehicle", utc_month(F.unix_micros("start_time")).alias("start_month")
    )
    declared = (
        select_channels(channels, wanted)
        .join(
            hint_shuffle_join(
                usable_samples.groupBy(*SERIES_KEY).agg(F.lit(1).alias("n_usable"))
            ),
            SERIES_KEY,
            "left",
        )
        .join(hint_shuffle_join(recording_dims), "file")
        .select(
            "channel",
            "vehicle",
            "start_month",
            F.lit(1).alias("n_declared"),
            "n_usable",
        )
    )
    totals = (
        recording_dims.groupBy("vehicle", "start_month")
        .agg(F.count("*").alias("n_recordings"))
        .withColumn("channel", F.explode(_name_array(wanted)))
    )
    keys = ["channel", "vehicle", "start_month"]
    count_columns = ["n_recordings", "n_declared", "n_usable"]
    grain = (
        F.when(F.col("vehicle").isNull(), "fleet")
        .when(F.col("start_month").isNull(), "vehicle")
        .otherwise("vehicle_month")
    )
    return (
        totals.unionByName(declared, allowMissingColumns=True)
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns])
        .select(
            "channel",
            grain.alias("grain"),
            *[F.coalesce(name, F.lit("*")).alias(name) for name in keys[1:]],
            *count_columns,
            (F.col("n_usable") / F.col("n_recordings")).alias("usable_share"),
        )
    )


def channel_counts(
    recordings: DataFrame, channels: DataFrame, samples: DataFrame
) -> DataFrame:
    """Count the declared channels, clock groups, supported channels and logged channels per recording."""
    sampled_channels = samples.groupBy(*SERIES_KEY).agg(F.lit(True).alias("sampled"))
    supported = is_supported(F.col("kind"))
    counts = (
        channels.join(hint_shuffle_join(sampled_channels), SERIES_KEY, "left")
        .groupBy("file")
        .agg(
            F.count("*").alias("n_channels"),
            F.count_distinct("group_id").alias("n_groups"),
            F.count_if(supported).alias("n_supported"),
            F.count_if(supported & F.col("sampled")).alias("n_logged"),
        )
    )
    return (
        recordings.select("file")
        .join(hint_shuffle_join(counts), "file", "left")
        .fillna(0)
    )


def dropped_channels(channels: DataFrame, samples: DataFrame) -> DataFrame:
    """Return declared channels that get no output column, with the reason: ``unsupported`` or ``empty``."""
    supported = is_supported(F.col("kind"))
    unsupported_names = materialize(
        channels.filter(~supported)
        .select("channel", F.lit(True).alias("counted"))
        .distinct()
    )
    # Count distinct samples only where the count may be reported; other channels just need an existence check.
    sample_counts = (
        samples.join(broadcast_if_small(unsupported_names), "channel", "left")
        .groupBy(*SERIES_KEY)
        .agg(
            F.count_distinct(F.when(F.col("counted"), F.col("seq"))).alias("n_samples")
        )
    )
    return (
        channels.join(hint_shuffle_join(sample_counts), SERIES_KEY, "left")
        .filter(~supported | F.col("n_samples").isNull())
        .select(
            *SERIES_KEY,
            F.when(supported, "empty").otherwise("unsupported").alias("reason"),
            "kind",
            "ordinal",
            F.coalesce("n_samples", F.lit(0)).alias("n_samples"),
        )
    )
