"""Infer channel types and convert raw samples using each recording's conversion rules."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.channel_types import classify_conversion, is_supported
from signalyard.functions.values import (
    decode_text,
    integer_scale,
    is_finite,
    split_mixed,
    to_physical,
    to_physical_integer,
    try_scale,
    try_scale_unsigned,
    unsigned_as_double,
)
from signalyard.operators.bounded import (
    broadcast_if_small,
    hint_shuffle_join,
    weight_by_text_size,
)
from signalyard.operators.dedupe import SERIES_KEY, first_per_instant
from signalyard.operators.series import series_by_offset
from signalyard.workspace import materialize


def _cache_per_spark_context(
    build: Callable[..., dict[str, Column]],
) -> Callable[..., dict[str, Column]]:
    """Cache large column expressions per SparkContext, since building each node requires a JVM call."""
    cached = lru_cache(maxsize=4)(lambda context, *args: build(*args))
    return lambda *args: cached(SparkSession.active().sparkContext, *args)


def select_channels(df: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Filter to rows whose channel exactly matches one of ``names``; ``None`` keeps all rows."""
    return df if names is None else df.filter(F.col("channel").isin(list(names)))


def filter_by_channel_names(samples: DataFrame, channels: DataFrame) -> DataFrame:
    """Filter to rows whose channel name appears in ``channels``, regardless of file.

    A fleet has few distinct channel names even with many recordings, so this is a cheap pre-filter before a shuffle.
    """
    return samples.join(
        broadcast_if_small(materialize(channels.select("channel").distinct())),
        "channel",
        "left_semi",
    )


def drop_unsupported(channels: DataFrame) -> DataFrame:
    """Drop channels whose raw kind has no output type."""
    return channels.filter(is_supported(F.col("kind")))


def drop_empty_channels(channels: DataFrame, samples: DataFrame) -> DataFrame:
    """Drop channels that have no samples."""
    return channels.join(
        hint_shuffle_join(samples.select(*SERIES_KEY).distinct()),
        SERIES_KEY,
        "left_semi",
    )


def drop_invalid(samples: DataFrame) -> DataFrame:
    """Drop samples that the logger flagged as invalid."""
    return samples.filter("is_valid")


@_cache_per_spark_context
def _type_columns() -> dict[str, Column]:
    return classify_conversion(*map(F.col, ["conv_type", "kind", "bits", "a", "b"]))


def with_types(channels: DataFrame) -> DataFrame:
    """Add ``dtype``, ``has_conversion`` and ``has_labels`` to channel definitions."""
    return channels.withColumns(_type_columns())


@_cache_per_spark_context
def _rule_columns() -> dict[str, Column]:
    has_conversion = F.col("has_conversion")
    a = F.col("a")
    return {
        "a": F.when(has_conversion, a),
        "scale": F.when(
            has_conversion & (F.col("dtype") != "double"), integer_scale(a, F.col("b"))
        ),
        "labels": F.when(F.col("has_labels"), F.col("labels")),
    }


def to_conversion_rules(channels: DataFrame) -> DataFrame:
    """Derive conversion rules from channel definitions that include a ``labels`` map.

    ``a`` and ``labels`` are set to null where they have no effect, and integer types get a ``scale``.
    """
    return with_types(channels).withColumns(_rule_columns())


def attach_channel_info(
    samples: DataFrame,
    channels: DataFrame,
    value_labels: DataFrame,
    per_file: DataFrame | None = None,
) -> DataFrame:
    """Join each sample to its channel's conversion rule, dropping samples without a supported channel.

    Samples are joined only once: the labels (as a map, limited to 65,535 entries by the file format)
    and the columns of ``per_file`` are added to the rules first. Files missing from ``per_file`` are dropped.
    """
    typed_channels = with_types(drop_unsupported(channels))
    labels = value_labels.select(
        F.col("file").alias("_file"),
        F.col("channel").alias("_channel"),
        "code",
        "label",
    )
    join_condition = (
        (F.col("file") == F.col("_file"))
        & (F.col("channel") == F.col("_channel"))
        & F.col("has_labels")
    )
    label_entries = F.collect_set(
        F.when(F.col("code").isNotNull(), F.struct("code", "label"))
    )
    labelled_channels = (
        typed_channels.join(hint_shuffle_join(labels), join_condition, "left")
        .groupBy(*channels.columns)
        .agg(F.map_from_entries(label_entries).alias("labels"))
    )
    rules = to_conversion_rules(labelled_channels).select(
        *SERIES_KEY, "kind", "dtype", "a", "b", "scale", "labels"
    )
    if per_file is not None:
        rules = rules.join(hint_shuffle_join(per_file), "file")
    return samples.join(
        broadcast_if_small(rules, channels, weight_by_text_size(value_labels, "label")),
        SERIES_KEY,
    )


@_cache_per_spark_context
def _value_columns(source: str) -> dict[str, Column]:
    raw_int, kind, dtype, a, b = map(F.col, ["raw_int", "kind", "dtype", "a", "b"])
    label = F.try_element_at("labels", raw_int)
    raw_double = F.when(kind == "f", F.col("raw_float")).otherwise(
        raw_int.cast("double")
    )
    physical_int = to_physical_integer(
        raw_int, F.col("scale"), F.concat_ws(", channel ", source, "channel")
    )
    return {
        "value_int": F.when(dtype.isin("int", "bigint") & label.isNull(), physical_int),
        "value_float": F.when(
            (dtype == "double") & label.isNull(), to_physical(raw_double, a, b)
        ),
        "value_text": F.when(kind == "S", decode_text(F.col("raw_bytes"))).otherwise(
            label
        ),
    }


def convert_samples(samples: DataFrame, source: str = "file") -> DataFrame:
    """Add physical value columns to samples already joined to their conversion rule.

    At most one of ``value_int``, ``value_float`` and ``value_text`` is non-null. A labelled code gets
    its label as text and no numeric value. ``value_number`` holds either numeric value as a double.
    ``source`` names the column whose value is included in overflow error messages.
    """
    converted = samples.withColumns(_value_columns(source))
    return converted.withColumn(
        "value_number", F.coalesce("value_float", F.col("value_int").cast("double"))
    )


@_cache_per_spark_context
def _value_array_columns() -> dict[str, Column]:
    kind, dtype, a, b, labels, is_label = map(
        F.col, ["kind", "dtype", "a", "b", "labels", "is_label"]
    )
    is_uint64 = (kind == "u") & (F.col("bits") == 64)

    def transform_integers(
        signed_fn: Callable[[Column], Column], unsigned_fn: Callable[[Column], Column]
    ) -> Column:
        uint64_values = F.transform(
            integers,
            lambda raw: F.when(raw < 0, unsigned_fn(raw)).otherwise(signed_fn(raw)),
        )
        return F.when(is_uint64, uint64_values).otherwise(
            F.transform(integers, signed_fn)
        )

    def lookup_label(raw: Column) -> Column:
        return F.when((raw >= 0) | ~is_uint64, F.try_element_at(labels, raw))

    unlabelled = F.transform(
        "raw_int", lambda raw: F.when(lookup_label(raw).isNull(), raw)
    )
    integers = F.when(labels.isNull(), F.col("raw_int")).otherwise(unlabelled)
    scale = F.col("scale")
    scaled = transform_integers(
        lambda raw: try_scale(raw, scale), lambda bits: try_scale_unsigned(bits, scale)
    )
    doubles = transform_integers(lambda raw: raw.cast("double"), unsigned_as_double)
    return {
        "value_int": F.when(~is_label & dtype.isin("int", "bigint"), scaled),
        "value_float": F.when(
            ~is_label & (dtype == "double"),
            F.transform(
                F.when(kind == "f", F.col("raw_float")).otherwise(doubles),
                lambda raw: to_physical(raw, a, b),
            ),
        ),
        "value_text": F.when(is_label, F.transform("raw_int", lookup_label)).when(
            kind == "S", F.transform("raw_bytes", decode_text)
        ),
    }


def convert_arrays(channels: DataFrame) -> DataFrame:
    """Like :func:`convert_samples`, for rows holding a rule and arrays of raw samples decoded from a ``path``.

    Exactly one of the three value arrays is non-null. A channel with labels produces a second row for them.
    Integers that overflow 64 bits become null; triage quarantines files where one would reach an output table.
    """
    is_label_flags = F.when(F.col("has_labels"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    return channels.withColumn("is_label", F.explode(is_label_flags)).withColumns(
        _value_array_columns()
    )


def filter_usable_samples(values: DataFrame) -> DataFrame:
    """Filter to converted samples that are valid and have a finite numeric value."""
    return drop_invalid(values).filter(is_finite(F.col("value_number")))


def to_readings(usable_samples: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one ``reading`` per channel and timestamp: the numeric value of the first usable sample."""
    return first_per_instant(
        usable_samples, ["value_number", *extra_columns]
    ).withColumnRenamed("value_number", "reading")


def get_channel_texts(samples: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the ``value_text`` of the first sample at each timestamp of every text channel."""
    text_channels = channels.filter(F.col("kind") == "S").select(*SERIES_KEY)
    texts = filter_by_channel_names(samples, text_channels).join(
        broadcast_if_small(text_channels), SERIES_KEY, "left_semi"
    )
    return first_per_instant(
        texts.withColumn("value_text", decode_text(F.col("raw_bytes"))), ["value_text"]
    )


def parse_numeric_text(texts: DataFrame) -> DataFrame:
    """Parse each text value as a number and flag whether its channel has any numeric values."""
    series = series_by_offset(*SERIES_KEY)
    parsed = series.sliced(texts.withColumns(split_mixed(F.col("value_text"))))
    has_numbers = F.sum("n_numbers").over(series.whole) > 0
    numeric_flags = series.summaries(
        parsed,
        {"n_numbers": F.count("value_number")},
        {"has_numeric_half": has_numbers},
    )
    return parsed.join(numeric_flags, series.slice_keys).drop("_slice")
