"""Fill nulls in a wide table along each recording's timeline.

``like`` optionally supplies the table's source samples, which are cheaper to count (see ``series``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalyard.functions.names import column
from signalyard.functions.values import finite_or_null
from signalyard.operators.align import WideColumn, align, text_columns
from signalyard.operators.series import (
    series_by_offset,
    with_bounded_neighbours,
    with_neighbours,
)


def _non_null_points(names: Sequence[str]) -> dict[str, Column]:
    """Build a ``(t, value)`` struct for each column, null wherever the value is null."""
    return {
        f"_point{index}": F.when(
            column(name).isNotNull(), F.struct("t", column(name).alias("value"))
        )
        for index, name in enumerate(names)
    }


def _linear_interpolate(prev_point: Column, next_point: Column) -> Column:
    """Linearly interpolate the value at ``t`` between two points; null if either is missing."""
    fraction = F.try_divide(
        F.col("t") - prev_point["t"], next_point["t"] - prev_point["t"]
    )
    return prev_point["value"] + (next_point["value"] - prev_point["value"]) * fraction


def fill_forward(
    wide: DataFrame, names: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Forward-fill each column with no age limit; rows before its first value stay null."""
    aliases = {f"_value{index}": column(name) for index, name in enumerate(names)}
    other_columns = [column(name) for name in wide.columns if name not in names]
    renamed = wide.withColumns(aliases).select(*other_columns, *aliases)
    with_previous = with_neighbours(
        renamed, series_by_offset("file", like=like), previous=list(aliases)
    )
    filled = {
        name: F.coalesce(alias, f"previous_{alias}")
        for name, alias in zip(names, aliases)
    }
    return with_previous.withColumns(filled).select(*map(column, wide.columns))


def forward_fill(wide: DataFrame, names: Sequence[str], max_age: float) -> DataFrame:
    """Forward-fill each column with its last value if that is at most ``max_age`` old (an as-of join)."""
    points = _non_null_points(names)
    with_previous = with_bounded_neighbours(
        wide.withColumns(points),
        series_by_offset("file"),
        max_age,
        previous=list(points),
    )
    filled = {}
    for name, point in zip(names, points):
        prev_point = F.col(f"previous_{point}")
        filled[name] = F.coalesce(
            column(name),
            F.when(F.col("t") - prev_point["t"] <= max_age, prev_point["value"]),
        )
    return with_previous.withColumns(filled).select(*map(column, wide.columns))


def interpolate_linear(
    wide: DataFrame, names: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Interpolate linearly in time between finite values; null before the first, forward-filled after the last."""
    points = _non_null_points(names)
    with_points = wide.withColumns(
        {name: finite_or_null(column(name)) for name in names}
    ).withColumns(points)
    with_adjacent = with_neighbours(
        with_points.drop(*map(column, names)),
        series_by_offset("file", like=like),
        list(points),
        list(points),
    )
    filled = {}
    for name, point in zip(names, points):
        prev_point = F.col(f"previous_{point}")
        next_point = F.col(f"next_{point}")
        filled[name] = F.coalesce(
            F.col(point)["value"],
            _linear_interpolate(prev_point, next_point),
            prev_point["value"],
        )
    return with_adjacent.withColumns(filled).select(*map(column, wide.columns))


def to_dense_frame(
    values: DataFrame,
    numbers: Sequence[str],
    texts: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Build a gap-free wide table per recording, with ``t_rel`` measured from its first row.

    A channel is interpolated if its type in that recording is double and forward-filled otherwise.
    Rows before its first value are backfilled with that value.
    """
    finite_value = finite_or_null(F.col("value_number"))
    channels = [
        WideColumn(name, name, finite_value) for name in numbers
    ] + text_columns(texts)
    is_continuous = (F.col("dtype") == "double").alias("smooth")
    points = [
        WideColumn(
            f"_point{index}",
            channel,
            F.when(
                value.isNotNull(), F.struct("t", value.alias("value"), is_continuous)
            ),
        )
        for index, (_, channel, value) in enumerate(channels)
    ]
    point_names = [point.name for point in points]
    with_adjacent = with_neighbours(
        align(values, points),
        series_by_offset("file", like=like),
        point_names,
        point_names,
    )

    filled = []
    for point in points:
        current_point, prev_point, next_point = (
            F.col(prefix + point.name) for prefix in ("", "previous_", "next_")
        )
        interpolated = (
            [F.when(prev_point["smooth"], _linear_interpolate(prev_point, next_point))]
            if point.channel in numbers
            else []
        )
        filled.append(
            F.coalesce(
                current_point["value"],
                *interpolated,
                prev_point["value"],
                next_point["value"],
            ).alias(point.channel)
        )
    return with_adjacent.select(
        "file", "t", (F.col("t") - F.col("first_t")).alias("t_rel"), *filled
    )
