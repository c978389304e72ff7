"""Schema planning for wide tables. Columns are represented as rows, so a whole fleet is planned at once."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.channel_types import widest_type
from signalyard.functions.names import ascii_lower
from signalyard.operators.align import WideColumn
from signalyard.operators.bounded import collect_bounded, hint_shuffle_join
from signalyard.operators.conversion import (
    attach_channel_info,
    convert_samples,
    drop_empty_channels,
    drop_unsupported,
    filter_by_channel_names,
    with_types,
)
from signalyard.operators.dedupe import SERIES_KEY, first_per_instant
from signalyard.operators.series import SeriesSpec, with_row_number
from signalyard.schemas import CHANNEL_TYPES, LABEL_SUFFIX, TAG_TYPES

LEADING_COLUMNS = TAG_TYPES | {"t": "double"}
LAYOUT_FIELDS = ["position", "stored_name", "channel", "is_label", "dtype"]
LAYOUT_TYPE = "array<struct<position: int, stored_name: string, channel: string, is_label: boolean, dtype: string>>"
MAX_WIDE_COLUMNS = 20_000


def get_logged_channels(channels: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the supported channels that have samples, with their types. Only these get a column."""
    return with_types(drop_empty_channels(drop_unsupported(channels), samples))


def widen_channel_types(channels: DataFrame, *keys: str) -> DataFrame:
    """Merge definitions per channel name and ``keys``, widening the type to fit all of them."""
    return channels.groupBy(*keys, "channel").agg(
        F.min("ordinal").alias("ordinal"),
        widest_type(F.col("dtype")).alias("dtype"),
        F.max("has_labels").alias("has_labels"),
    )


def expand_columns(channels: DataFrame) -> DataFrame:
    """Explode typed channels into one row per column: the value column, plus an ``is_label`` column if labelled."""
    is_label = F.col("is_label")
    label_flags = F.when(F.col("has_labels"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    return channels.withColumn("is_label", F.explode(label_flags)).withColumns(
        {
            "column_name": F.concat(
                "channel", F.when(is_label, LABEL_SUFFIX).otherwise("")
            ),
            "dtype": F.when(is_label, "string").otherwise(F.col("dtype")),
        }
    )


def assign_column_positions(
    columns: DataFrame,
    table: str,
    reserved: Sequence[str],
    normalize_case: Callable[[Column], Column] = F.lower,
) -> DataFrame:
    """Add ``position``, ``clashes`` and ``stored_name`` to the columns of each ``table``.

    A column clashes if its case-normalized name is reserved or already used by an earlier column. It is
    then stored with a hash suffix that depends only on its channel, so the suffix is stable across tables.
    """
    sort_keys = ["ordinal", "channel", "is_label"]
    normalized_name = normalize_case(F.col("column_name"))
    name_window = Window.partitionBy(table, normalized_name).orderBy(*sort_keys)
    suffix = F.substring(F.sha2(F.concat_ws(":", "is_label", "channel"), 256), 1, 8)
    return (
        columns.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(table).orderBy(*sort_keys)),
        )
        .withColumn(
            "clashes",
            normalized_name.isin([name.lower() for name in reserved])
            | (F.row_number().over(name_window) > 1),
        )
        .withColumn(
            "stored_name",
            F.concat_ws("__", "column_name", F.when(F.col("clashes"), suffix)),
        )
    )


def plan_layouts(channels: DataFrame, table: str, reserved: Sequence[str]) -> DataFrame:
    """Return the ``layout`` of each ``table``: the ``LAYOUT_FIELDS`` of its channel columns, ordered by position."""
    positioned = assign_column_positions(expand_columns(channels), table, reserved)
    return positioned.groupBy(table).agg(
        F.sort_array(F.collect_list(F.struct(*LAYOUT_FIELDS))).alias("layout")
    )


def build_shared_layout(channels: DataFrame, reserved: Sequence[str]) -> list[dict]:
    """Build the layout of a single wide table that fits all the given typed channels, as a list of dicts."""
    merged = expand_columns(widen_channel_types(channels)).withColumn(
        "table", F.col("ordinal").isNull()
    )
    positioned = assign_column_positions(merged, "table", reserved).select(
        *LAYOUT_FIELDS
    )
    return [
        row.asDict()
        for row in sorted(
            collect_bounded(positioned, MAX_WIDE_COLUMNS, "the wide schema")
        )
    ]


def build_dataset_layout(channels: DataFrame, reserved: Sequence[str]) -> list[dict]:
    """Like :func:`build_shared_layout`, but fixed before any values are read, so scaled integers use 64 bits.

    A channel that is always text becomes a single string column. If some recordings log it as numeric, its
    text goes into the label column, so type widening never casts numbers to strings.
    """
    dtype = F.col("dtype")
    is_text = dtype == "string"
    may_overflow = (dtype == "int") & F.col("has_conversion")
    numeric_type = widest_type(
        F.when(is_text, "int").when(may_overflow, "bigint").otherwise(dtype)
    )
    merged = channels.groupBy("channel").agg(
        F.min("ordinal").alias("ordinal"),
        (~F.every(is_text) & F.some(F.col("has_labels") | is_text)).alias("has_labels"),
        F.when(F.every(is_text), "string").otherwise(numeric_type).alias("dtype"),
    )
    return build_shared_layout(merged, reserved)


def layout_literal(layout: list[dict]) -> Column:
    """Convert a collected layout to a literal column."""
    return F.from_json(F.lit(json.dumps(layout)), LAYOUT_TYPE)


def layout_to_wide_columns(layout: list[dict]) -> list[WideColumn]:
    """Build the ordered, typed columns that pivot converted samples into a dataset's layout."""
    value_by_dtype = {
        "int": F.col("value_int").cast("int"),
        "bigint": F.col("value_int"),
        "double": F.col("value_number"),
        "string": F.col("value_text"),
    }
    return [
        WideColumn(
            c["stored_name"],
            c["channel"],
            F.when(F.col("channel") == c["channel"], value_by_dtype[c["dtype"]]),
        )
        for c in layout
    ]


def infer_recording_columns(
    samples: DataFrame, channels: DataFrame, value_labels: DataFrame
) -> DataFrame:
    """Infer the minimal wide-table schema of each recording, one row per column, before any renaming.

    A channel whose values are all labels gets no numeric column.
    """
    labelled_channels = with_types(channels).filter("has_labels")
    labelled_samples = convert_samples(
        attach_channel_info(
            filter_by_channel_names(samples, labelled_channels),
            labelled_channels,
            value_labels,
        )
    )
    numeric_flags = (
        first_per_instant(labelled_samples, ["value_number"])
        .groupBy(*SERIES_KEY)
        .agg((F.count("value_number") > 0).alias("has_numbers"))
    )
    logged_channels = get_logged_channels(channels, samples).join(
        hint_shuffle_join(numeric_flags), SERIES_KEY, "left"
    )
    required_columns = expand_columns(logged_channels).filter(
        F.col("is_label") | F.coalesce("has_numbers", F.lit(True))
    )

    def build_field(
        position: Column, name: Column, channel: Column, dtype: Column, clashes: Column
    ) -> Column:
        return F.struct(
            position.alias("col_pos"),
            name.alias("column_name"),
            channel.alias("channel"),
            dtype.alias("dtype"),
            channel.isNotNull().alias("is_nullable"),
            clashes.alias("clashes"),
        )

    leading_fields = [
        build_field(
            F.lit(position),
            F.lit(name),
            F.lit(None).cast("string"),
            F.lit(dtype),
            F.lit(False),
        )
        for position, (name, dtype) in enumerate(LEADING_COLUMNS.items(), 1)
    ]
    channel_field = build_field(
        F.col("position") + len(leading_fields),
        *map(F.col, ["column_name", "channel", "dtype", "clashes"]),
    )
    fields = F.when(
        F.col("position") == 1, F.array(*leading_fields, channel_field)
    ).otherwise(F.array(channel_field))
    return assign_column_positions(
        required_columns, "file", list(LEADING_COLUMNS), ascii_lower
    ).select("file", F.inline(fields))


def infer_fleet_schema(logged_channels: DataFrame) -> DataFrame:
    """Merge typed channels into one row per name, with its position, widest type and case-collision flag."""
    merged = logged_channels.groupBy("channel").agg(
        F.min("ordinal").alias("ordinal"),
        F.array_intersect(F.lit(list(CHANNEL_TYPES)), F.collect_set("dtype")).alias(
            "seen_types"
        ),
        F.count("*").alias("n_recordings"),
    )
    normalized_name = ascii_lower(F.col("channel"))
    is_reserved = normalized_name.isin([name.lower() for name in LEADING_COLUMNS])
    return with_row_number(
        merged, SeriesSpec((), "ordinal", 1, ties=("channel",)), "col_pos", start=1
    ).select(
        "channel",
        F.col("col_pos").cast("int"),
        F.element_at("seen_types", -1).alias("merged_type"),
        "seen_types",
        "n_recordings",
        (
            is_reserved | (F.count("*").over(Window.partitionBy(normalized_name)) > 1)
        ).alias("case_clash"),
    )
