"""Completeness and referential integrity checks for the archive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions import names
from signalyard.operators.bounded import broadcast_if_small, hint_shuffle_join
from signalyard.operators.dedupe import SERIES_KEY
from signalyard.operators.metadata import pair_consecutive_recordings
from signalyard.schemas import CONVERSION_VALUE_TO_TEXT
from signalyard.workspace import materialize


def _check_samples(samples: DataFrame, channels: DataFrame) -> DataFrame:
    """Flag undeclared channels and missing raw values per file, without joining every sample to its channel.

    Samples are deduplicated by which raw columns are non-null. All-null samples stay distinct, as their value
    is missing for any channel kind. Only values in the wrong column, a rare fault, require a second scan.
    """
    presence_flags = {
        f"has_{name}": F.col(f"raw_{name}").isNotNull()
        for name in ("int", "float", "bytes")
    }
    pattern_key = [*SERIES_KEY, *presence_flags]
    flagged_samples = samples.withColumns(presence_flags)
    blank_seq = F.when(~F.greatest(*presence_flags), F.col("seq")).alias("blank_seq")
    kind = F.col("kind")
    null_patterns = materialize(
        flagged_samples.select(*pattern_key, blank_seq)
        .distinct()
        .join(hint_shuffle_join(channels), SERIES_KEY, "left")
    )

    has_expected_raw = F.when(kind.isin("u", "i"), F.col("has_int")).when(
        kind == "f", F.col("has_float")
    )
    invalid_patterns = null_patterns.filter(
        kind.isNotNull() & ~has_expected_raw.otherwise(F.col("has_bytes"))
    )
    missing_raw = invalid_patterns.filter(F.col("blank_seq").isNotNull()).select("file")
    misplaced = invalid_patterns.filter(F.col("blank_seq").isNull()).select(
        *pattern_key
    )
    if not misplaced.isEmpty():
        missing_raw = missing_raw.union(
            flagged_samples.join(broadcast_if_small(misplaced), pattern_key)
            .select(*SERIES_KEY, "seq")
            .distinct()
            .select("file")
        )

    sampled_channels = null_patterns.groupBy(*SERIES_KEY).agg(
        F.max(kind.isNull()).cast("int").alias("undeclared_channel")
    )
    return sampled_channels.select(
        "file", F.lit(1).alias("samples"), "undeclared_channel"
    ).unionByName(
        missing_raw.withColumn("missing_raw", F.lit(1)), allowMissingColumns=True
    )


def _check_labels(value_labels: DataFrame, channels: DataFrame) -> DataFrame:
    is_orphaned = ~F.col("conv_type").eqNullSafe(CONVERSION_VALUE_TO_TEXT)
    return value_labels.join(hint_shuffle_join(channels), SERIES_KEY, "left").select(
        "file", is_orphaned.cast("int").alias("stray_label")
    )


def find_integrity_violations(
    recordings: DataFrame,
    channels: DataFrame,
    value_labels: DataFrame,
    samples: DataFrame,
) -> DataFrame:
    """Return ``file, problem, n_cases`` for each file and type of inconsistency between the four tables."""
    check_results = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        [
            recordings.select("file", F.lit(1).alias("headers")),
            channels.select("file", F.lit(1).alias("channels")),
            _check_labels(value_labels, channels),
            _check_samples(samples, channels),
        ],
    )
    totals = (
        check_results.groupBy("file")
        .agg(*[F.sum(name).alias(name) for name in check_results.columns[1:]])
        .fillna(0)
    )
    has_header, has_channels, has_samples = (
        F.col(name) > 0 for name in ("headers", "channels", "samples")
    )
    completeness_checks = {
        "no_header": ~has_header,
        "no_channels": has_header & ~has_channels,
        "no_samples": has_channels & ~has_samples,
    }
    return (
        totals.withColumns(
            {
                name: is_violated.cast("long")
                for name, is_violated in completeness_checks.items()
            }
        )
        .unpivot(
            "file",
            [*completeness_checks, "undeclared_channel", "stray_label", "missing_raw"],
            "problem",
            "n_cases",
        )
        .filter("n_cases > 0")
    )


def _parse_file_index(path: Column) -> Column:
    return F.regexp_extract(names.name_field(path, 3), r"\AF?(\d{1,9})\z", 1).try_cast(
        "long"
    )


def find_index_gaps(recordings: DataFrame) -> DataFrame:
    """Return recordings whose file index exceeds that of the logger's previous recording by more than one."""
    file = F.col("file")
    index = _parse_file_index(file)
    previous_index = _parse_file_index(F.col("previous_file"))
    return (
        pair_consecutive_recordings(recordings.filter(index.isNotNull()))
        .select(
            file,
            names.filename_field(file).alias("vehicle"),
            names.name_field(file, 2).alias("ring_buffer"),
            "previous_file",
            (previous_index + 1).alias("first_missing"),
            (index - previous_index - 1).alias("n_missing"),
        )
        .filter("n_missing > 0")
    )
