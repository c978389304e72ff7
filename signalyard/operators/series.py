"""Window operations that scale to series of any length.

A window partitioned by recording would process a ten-week recording in a single task. Instead, each
series is partitioned into time slices that are sorted independently, and only one summary row per
slice is combined at the series level. Oversized slices, such as those from a burst at many kilohertz,
are split further. Results do not depend on the slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from signalyard.functions.names import column
from signalyard.functions.times import SECOND
from signalyard.operators.bounded import (
    broadcast_if_small,
    mark_for_shuffle_reuse,
    hint_shuffle_join,
)
from signalyard.workspace import materialize

# Session config key for the initial slice length, before oversized slices are split.
SLICE_SECONDS_KEY = "spark.signalyard.sliceSeconds"
DEFAULT_SLICE_SECONDS = 300
MAX_SLICE_ROWS = 200_000


@dataclass(frozen=True)
class SeriesSpec:
    """Defines how rows are partitioned into series and ordered.

    ``keys`` identify a series and must not be null. ``clock`` is the numeric ordering column, and
    ``ties`` lists the tiebreaker columns. ``width`` is the slice length in clock units.
    ``like`` is an optional DataFrame that is cheaper to count and has at least the rows' keys and clock values.
    """

    keys: tuple[str, ...]
    clock: str
    width: float
    ties: tuple[str, ...] = ()
    like: DataFrame | None = None

    def slice_at(self, offset: float = 0) -> Column:
        """Return the index of the slice that contains a row's clock value plus ``offset``."""
        return F.floor((F.col(self.clock) + offset) / self.width)

    @property
    def slice_keys(self) -> list[str]:
        return [*self.keys, "_slice"]

    @property
    def within_slice(self) -> WindowSpec:
        """Ordered window over the rows of one slice."""
        return Window.partitionBy(*self.slice_keys).orderBy(self.clock, *self.ties)

    @property
    def across_slices(self) -> WindowSpec:
        """Ordered window over the slice summaries of one series. Do not use on raw rows."""
        return Window.partitionBy(*self.keys).orderBy("_slice")

    @property
    def whole(self) -> WindowSpec:
        """Unordered window over all slice summaries of one series. Do not use on raw rows."""
        return Window.partitionBy(*self.keys)

    @property
    def _position(self) -> Column:
        return F.col(self.clock) / self.width

    def _counted(self, df: DataFrame) -> DataFrame:
        rows = df if self.like is None else self.like
        return rows.select(*self.keys, self.clock, self.slice_at().alias("_slice"))

    def _crowded(self, rows: DataFrame) -> DataFrame:
        """Return oversized slices and the ``_step`` to split them by, a power of two so that boundaries are exact."""
        extent = (F.max(self._position) - F.min(self._position)).alias("extent")
        slice_stats = rows.groupBy(*self.slice_keys).agg(
            F.count("*").alias("size"), extent
        )
        step = F.pow(
            2, F.floor(F.log2(F.col("extent") * MAX_SLICE_ROWS / 2 / F.col("size")))
        )
        oversized_slices = slice_stats.filter(
            (F.col("size") > MAX_SLICE_ROWS) & (step > 0)
        )
        return oversized_slices.select(*self.slice_keys, step.alias("_step"))

    def is_crowded(self, df: DataFrame) -> bool:
        """Return whether any slice of the full ``width`` would need to be split."""
        return not self._crowded(self._counted(df)).isEmpty()

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, which increases with the clock. A slice has at most ``MAX_SLICE_ROWS`` rows or a single clock value."""
        refined_slice = F.coalesce(
            self._position - F.pmod(self._position, F.col("_step")), "_slice"
        )
        rows = df.withColumn("_slice", self.slice_at())
        rows_to_count = self._counted(df)
        while not (split_steps := materialize(self._crowded(rows_to_count))).isEmpty():
            split_steps = broadcast_if_small(split_steps)
            rows = rows.join(split_steps, self.slice_keys, "left").select(
                *map(column, df.columns), refined_slice.alias("_slice")
            )
            rows_to_count = (
                rows_to_count.join(split_steps, self.slice_keys)
                .withColumn("_slice", refined_slice)
                .drop("_step")
            )
        return rows

    def distributed(self, rows: DataFrame) -> DataFrame:
        """Repartition by series and ``_slice``, in one shuffle that is reused by the rows and their summaries."""
        return mark_for_shuffle_reuse(rows.repartition(*self.slice_keys))

    def sliced(self, df: DataFrame) -> DataFrame:
        """Assign rows to slices and repartition by slice."""
        return self.distributed(self.with_slices(df))

    def summaries(
        self,
        rows: DataFrame,
        aggregates: Mapping[str, Column],
        window_exprs: Mapping[str, Column],
    ) -> DataFrame:
        """Evaluate ``window_exprs`` over the per-slice ``aggregates``, returning one row per slice to join back."""
        slice_stats = rows.groupBy(*self.slice_keys).agg(
            *[expr.alias(name) for name, expr in aggregates.items()]
        )
        return hint_shuffle_join(
            slice_stats.select(
                *self.slice_keys,
                *[expr.alias(name) for name, expr in window_exprs.items()],
            )
        )


def _get_slice_seconds() -> float:
    return float(
        SparkSession.active().conf.get(SLICE_SECONDS_KEY, str(DEFAULT_SLICE_SECONDS))
    )


def series_by_offset(*keys: str, like: DataFrame | None = None) -> SeriesSpec:
    """Return a spec for series ordered by ``t``, the seconds since the start of a recording."""
    return SeriesSpec(keys, "t", _get_slice_seconds(), like=like)


def series_by_wall_clock(*keys: str) -> SeriesSpec:
    """Return a spec for series ordered by ``micros``, the wall-clock time in microseconds."""
    return SeriesSpec(keys, "micros", _get_slice_seconds() * SECOND)


def _neighbour_columns(
    previous: Sequence[str], following: Sequence[str]
) -> list[tuple[str, str, str]]:
    """Return the output column, window function and source column for each requested neighbour."""
    return [(f"previous_{name}", "lag", name) for name in previous] + [
        (f"next_{name}", "lead", name) for name in following
    ]


def _nearest_non_null(function: str, source: str, window: WindowSpec) -> Column:
    return F.expr(f"{function}(`{source}`) IGNORE NULLS").over(window)


def with_neighbours(
    df: DataFrame,
    series: SeriesSpec,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add the previous or next non-null value of the given columns, regardless of distance.

    Each name in ``previous`` adds ``previous_<name>``, and each in ``following`` adds ``next_<name>``. The
    result also has ``first_<clock>``, the start of the series, and the ``_slice`` it is partitioned by.
    """
    neighbour_specs = _neighbour_columns(previous, following)
    rows = series.sliced(df)
    sort_key = (
        F.struct(series.clock, *series.ties) if series.ties else F.col(series.clock)
    )
    boundary_functions = {"lag": F.max_by, "lead": F.min_by}
    first_col = f"first_{series.clock}"
    boundary_aggs = {first_col: F.min(series.clock)}
    cross_slice_exprs = {first_col: F.min(first_col).over(series.across_slices)}
    for name, function, source in neighbour_specs:
        boundary_aggs[name] = boundary_functions[function](
            source, F.when(F.col(source).isNotNull(), sort_key)
        )
        cross_slice_exprs[f"_{name}"] = _nearest_non_null(
            function, name, series.across_slices
        )
    return (
        rows.withColumns(
            {
                name: _nearest_non_null(function, source, series.within_slice)
                for name, function, source in neighbour_specs
            }
        )
        .join(
            series.summaries(rows, boundary_aggs, cross_slice_exprs), series.slice_keys
        )
        .select(
            *rows.columns,
            first_col,
            *[
                F.coalesce(name, f"_{name}").alias(name)
                for name, _, _ in neighbour_specs
            ],
        )
    )


def with_bounded_neighbours(
    df: DataFrame,
    series: SeriesSpec,
    max_distance: float,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`with_neighbours`, but neighbours beyond ``max_distance`` may be null.

    Rows near a slice boundary are replicated to the adjacent slice, so one pass is enough
    unless a slice is oversized. The result keeps the ``_slice`` column it is partitioned by.
    """
    margin = 2 * max_distance
    series = replace(series, width=max(series.width, margin))
    if series.is_crowded(df):
        return with_neighbours(df, series, previous, following).drop(
            f"first_{series.clock}"
        )
    own_slice = series.slice_at()
    min_slice = series.slice_at(-margin) if following else own_slice
    max_slice = series.slice_at(margin) if previous else own_slice
    neighbour_specs = _neighbour_columns(previous, following)
    return (
        df.withColumn("_slice", F.explode(F.sequence(min_slice, max_slice)))
        .withColumns(
            {
                name: _nearest_non_null(function, source, series.within_slice)
                for name, function, source in neighbour_specs
            }
        )
        .filter(F.col("_slice") == own_slice)
    )


def with_duration(df: DataFrame, series: SeriesSpec, max_gap: float) -> DataFrame:
    """Add ``duration``, the time until the next row, or 0 if there is none within ``max_gap``."""
    next_col = f"next_{series.clock}"
    gap = F.col(next_col) - F.col(series.clock)
    return (
        with_bounded_neighbours(df, series, max_gap, following=[series.clock])
        .withColumn("duration", F.when(gap <= max_gap, gap).otherwise(0))
        .drop(next_col)
    )


def with_row_number(
    df: DataFrame, series: SeriesSpec, name: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers within each series, beginning at ``start``."""
    return number_sliced_rows(series.with_slices(df), series, name, start)


def number_sliced_rows(
    df: DataFrame, series: SeriesSpec, name: str, start: int = 0
) -> DataFrame:
    """Like :func:`with_row_number`, for rows that already have a ``_slice`` column."""
    rows = series.distributed(df)
    slice_offset = F.sum("_size").over(series.across_slices) - F.col("_size")
    return (
        rows.withColumn(name, F.row_number().over(series.within_slice))
        .join(
            series.summaries(rows, {"_size": F.count("*")}, {"_offset": slice_offset}),
            series.slice_keys,
        )
        .select(
            *df.drop("_slice").columns,
            (F.col("_offset") + F.col(name) + (start - 1)).alias(name),
        )
    )


def _merge_runs(
    partial_runs: DataFrame,
    group_keys: Sequence[str],
    continues_run: Column,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Merge each partial run with the previous one in its group where ``continues_run`` is true."""
    window = Window.partitionBy(*group_keys).orderBy("start_t")
    new_run_flag = F.when(continues_run, 0).otherwise(1)
    return (
        partial_runs.withColumns(
            {
                "_opens": new_run_flag,
                "_is_last": F.lead("start_t").over(window).isNull(),
            }
        )
        .withColumn(
            "_run",
            F.sum("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*group_keys, "_run")
        .agg(
            F.min("start_t").alias("start_t"),
            F.max("end_t").alias("end_t"),
            F.sum("n_readings").alias("n_readings"),
            F.max("_is_last").alias("_is_last"),
            *[
                F.min_by(name, "start_t").alias(name)
                for name in ["state", "previous_state", "previous_t", "_breaks"]
            ],
            *[measure.alias(name) for name, measure in measures.items()],
        )
    )


def find_runs(
    df: DataFrame,
    series: SeriesSpec,
    state: Column,
    max_gap: float = float("inf"),
    breaks: Column | None = None,
    keep: Column | None = None,
    measures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Find maximal runs of consecutive rows with the same ``state`` and no gap larger than ``max_gap``.

    A row for which ``breaks`` is true always starts a new run.

    Each run has the series keys, ``start_t``, ``end_t``, ``n_readings``, ``state``, and the
    ``previous_state`` and ``previous_t`` of the preceding row. Only runs that satisfy ``keep`` are
    returned. ``measures`` maps additional input columns to their aggregates. These are applied to rows
    and again to partial runs, so they must support reaggregation, like ``min(x)`` or ``min_by(x, start_t)``.
    """
    measures = measures or {}
    keep = F.lit(True) if keep is None else keep
    breaks = F.lit(False) if breaks is None else breaks
    within_max_gap = F.col("start_t") - F.col("previous_t") <= max_gap
    continues_run = (
        (F.col("state") == F.col("previous_state")) & within_max_gap & ~F.col("_breaks")
    )

    rows = (
        series.with_slices(df)
        .withColumns({"state": state, "_breaks": breaks})
        .withColumns(
            {
                "start_t": F.col(series.clock),
                "end_t": F.col(series.clock),
                "n_readings": F.lit(1),
            }
        )
    )
    slice_window = Window.partitionBy(*series.slice_keys).orderBy("start_t")
    rows = rows.withColumns(
        {
            "previous_state": F.lag("state").over(slice_window),
            "previous_t": F.lag("end_t").over(slice_window),
        }
    )
    partial_runs = _merge_runs(rows, series.slice_keys, continues_run, measures)

    # Only the first and last run of a slice can cross a slice boundary. They get a null `_lane`, which puts
    # them in one window partition per series; all other runs are complete and stay partitioned by slice.
    is_first_in_slice = F.col("_run") == 1
    is_boundary_run = is_first_in_slice | F.col("_is_last")
    merge_keys = [*series.keys, "_lane"]
    merge_window = Window.partitionBy(*merge_keys).orderBy("start_t")
    partial_runs = (
        partial_runs.filter(is_boundary_run | keep)
        .withColumn("_lane", F.when(~is_boundary_run, F.col("_slice")))
        .withColumns(
            {
                "previous_state": F.coalesce(
                    "previous_state", F.lag("state").over(merge_window)
                ),
                "previous_t": F.coalesce(
                    "previous_t", F.lag("end_t").over(merge_window)
                ),
            }
        )
    )
    runs = _merge_runs(
        partial_runs, merge_keys, is_first_in_slice & continues_run, measures
    )
    return runs.filter(keep).drop("_lane", "_run", "_is_last", "_breaks")
