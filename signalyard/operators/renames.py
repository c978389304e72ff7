"""Detect renamed channels by matching discontinued names to likely successors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions import names
from signalyard.operators.bounded import mark_for_shuffle_reuse, hint_shuffle_join
from signalyard.operators.conversion import filter_by_channel_names, select_channels
from signalyard.operators.dedupe import SERIES_KEY
from signalyard.operators.drift import DEFINITION_COLUMNS
from signalyard.operators.metadata import pair_consecutive_recordings
from signalyard.operators.statistics import QUANTILE_ACCURACY
from signalyard.workspace import materialize

PROFILE_QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]

# Name similarity has the lowest weight so that a rename to an unrelated name is still detected.
EVIDENCE_WEIGHTS = {
    "handover_share": 0.25,
    "definition_similarity": 0.25,
    "value_similarity": 0.25,
    "rate_similarity": 0.15,
    "name_similarity": 0.10,
}


def _compute_channel_lifetimes(recordings: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` recording that declares each channel name, per logger."""
    recording_order = recordings.select("file", "start_time").join(
        hint_shuffle_join(pair_consecutive_recordings(recordings)), "file", "left"
    )
    occurrence = F.struct("start_time", "file", "previous_file", *DEFINITION_COLUMNS)
    return (
        channels.join(hint_shuffle_join(recording_order), "file")
        .groupBy(names.logger(F.col("file")).alias("logger"), "channel")
        .agg(F.min(occurrence).alias("first"), F.max(occurrence).alias("last"))
    )


def _find_successor_candidates(
    lifetimes: DataFrame, watched_channels: Sequence[str]
) -> DataFrame:
    """Find names that first appear after a watched channel ends on more loggers than they overlap with it.

    Loggers where the order is reversed, as in a rollback, are excluded from both counts.
    """
    intervals = lifetimes.select("logger", "channel", F.struct("first", "last"))
    watched_intervals = select_channels(intervals, watched_channels).toDF(
        "logger", "channel", "old"
    )
    old_last = F.col("old.last")
    new_first = F.col("new.first")
    follows, precedes = (
        F.struct(f"{earlier}.last.start_time", f"{earlier}.last.file")
        < F.struct(f"{later}.first.start_time", f"{later}.first.file")
        for earlier, later in [("old", "new"), ("new", "old")]
    )
    is_consecutive = new_first["previous_file"].eqNullSafe(old_last["file"])
    definition_similarity = sum(
        old_last[field].eqNullSafe(new_first[field]).cast("int")
        for field in DEFINITION_COLUMNS
    ) / len(DEFINITION_COLUMNS)
    # Join fan-out is at most one row per watched channel, and the output is aggregated immediately.
    return (
        intervals.toDF("logger", "new_channel", "new")
        .join(hint_shuffle_join(watched_intervals), "logger")
        .groupBy("channel", "new_channel")
        .agg(
            F.count_if(follows).alias("n_loggers"),
            F.count_if(~follows & ~precedes).alias("n_coexisting"),
            F.min(F.when(follows, new_first["start_time"])).alias("first_seen"),
            F.avg(F.when(follows, is_consecutive.cast("int"))).alias("handover_share"),
            F.avg(F.when(follows, definition_similarity)).alias(
                "definition_similarity"
            ),
        )
        .filter(F.col("n_loggers") > F.col("n_coexisting"))
    )


def _profile_channels(usable_samples: DataFrame) -> DataFrame:
    """Compute the numeric value quantiles and median sampling rate of each channel."""
    quantiles = F.percentile_approx(
        "value_number", PROFILE_QUANTILES, QUANTILE_ACCURACY
    )
    rates = (
        usable_samples.groupBy(*SERIES_KEY)
        .agg(F.try_divide(F.count("*") - 1, F.max("t") - F.min("t")).alias("rate"))
        .groupBy("channel")
        .agg(F.percentile_approx("rate", 0.5, QUANTILE_ACCURACY).alias("rate"))
    )
    profiles = (
        usable_samples.groupBy("channel")
        .agg(quantiles.alias("quantiles"))
        .join(hint_shuffle_join(rates), "channel")
    )
    return profiles.select("channel", F.struct("quantiles", "rate"))


def _name_similarity(old: Column, new: Column) -> Column:
    old, new = (
        F.lower(F.regexp_replace(name, r"[^\p{L}\p{N}]", "")) for name in (old, new)
    )
    return 1 - F.levenshtein(old, new) / F.greatest(
        F.length(old), F.length(new), F.lit(1)
    )


def _value_similarity(old: Column, new: Column) -> Column:
    """Return 1 minus the maximum distance between corresponding quantiles, normalized by their combined range."""
    max_distance = F.array_max(F.zip_with(old, new, lambda a, b: F.abs(a - b)))
    all_quantiles = F.concat(old, new)
    return F.when(max_distance == 0, 1.0).otherwise(
        1
        - F.try_divide(
            max_distance, F.array_max(all_quantiles) - F.array_min(all_quantiles)
        )
    )


def propose_renames(
    recordings: DataFrame,
    channels: DataFrame,
    usable_samples: DataFrame,
    watched_channels: Sequence[str],
    min_score: float,
) -> DataFrame:
    """Propose at most one successor per watched channel, with a ``score`` from 0 to 1 and its components.

    Missing components, such as the value similarity of a non-numeric channel, count as a neutral 0.5.
    Each new name is proposed for at most one channel.
    """
    candidates = materialize(
        _find_successor_candidates(
            mark_for_shuffle_reuse(_compute_channel_lifetimes(recordings, channels)),
            watched_channels,
        )
    )
    candidate_names = candidates.select(
        F.explode(F.array("channel", "new_channel")).alias("channel")
    )
    profiles = materialize(
        _profile_channels(filter_by_channel_names(usable_samples, candidate_names))
    )
    old_rate = F.col("old.rate")
    new_rate = F.col("new.rate")
    scored = (
        candidates.join(
            hint_shuffle_join(profiles.toDF("channel", "old")), "channel", "left"
        )
        .join(
            hint_shuffle_join(profiles.toDF("new_channel", "new")),
            "new_channel",
            "left",
        )
        .withColumns(
            {
                "value_similarity": _value_similarity(
                    F.col("old.quantiles"), F.col("new.quantiles")
                ),
                "rate_similarity": F.least(
                    F.try_divide(old_rate, new_rate), F.try_divide(new_rate, old_rate)
                ),
                "name_similarity": _name_similarity(
                    F.col("channel"), F.col("new_channel")
                ),
            }
        )
        .withColumn(
            "score",
            sum(
                F.coalesce(name, F.lit(0.5)) * weight
                for name, weight in EVIDENCE_WEIGHTS.items()
            ),
        )
        .filter(F.col("score") >= min_score)
    )
    for partition_key, tiebreaker in [
        ("new_channel", "channel"),
        ("channel", "new_channel"),
    ]:
        rank = F.row_number().over(
            Window.partitionBy(partition_key).orderBy(F.desc("score"), tiebreaker)
        )
        scored = scored.withColumn("rank", rank).filter("rank = 1")
    return scored.select(
        "channel", "new_channel", "score", "n_loggers", "first_seen", *EVIDENCE_WEIGHTS
    )
