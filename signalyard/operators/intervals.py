"""Operations on per-vehicle wall-clock intervals, given as ``start`` and ``end`` in microseconds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signalyard.functions.times import DAY, absolute_micros, floor_to
from signalyard.operators.bounded import hint_shuffle_join
from signalyard.operators.metadata import with_vehicle

# Grid cell sizes for the overlap join, as powers of two: from about two seconds to the full timestamp range.
GRID_BITS = list(range(21, 64, 3))
OVERLAP_SALTS = 8


def compute_recording_spans(
    samples: DataFrame, recordings: DataFrame, *segment_keys: Column
) -> DataFrame:
    """Return ``file, start, end, vehicle``, spanning the first to the last sample of each recording or segment."""
    offsets = samples.groupBy("file", *segment_keys).agg(
        F.min("t").alias("start"), F.max("t").alias("end")
    )
    spans = offsets.join(hint_shuffle_join(recordings), "file").select(
        "file",
        *[
            absolute_micros(F.col("start_time"), F.col(bound)).alias(bound)
            for bound in ("start", "end")
        ],
    )
    return with_vehicle(spans)


def find_overlapping_pairs(spans: DataFrame) -> DataFrame:
    """Return ``vehicle, file_a, file_b, start, end`` for each pair of spans with an overlap of positive length.

    Two spans overlap if one starts inside the other. Each span is indexed in a grid whose cell size is
    close to its own length, and each start time probes one cell of every grid. A pair therefore matches
    at most once, and a span of ten weeks costs no more than one of ten seconds.
    """
    start, end = F.col("start"), F.col("end")
    spans = spans.filter(end > start)
    grids = F.lit(GRID_BITS)

    def to_grid_cell(micros: Column) -> Column:
        return F.call_function("shiftright", micros, F.col("grid"))

    indexed_spans = (
        spans.withColumn(
            "grid",
            F.array_min(F.filter(grids, lambda bits: bits >= F.log2(end - start))),
        )
        .withColumn(
            "cell", F.explode(F.sequence(to_grid_cell(start), to_grid_cell(end)))
        )
        .withColumn("salt", F.explode(F.lit(list(range(OVERLAP_SALTS)))))
    )
    start_probes = spans.withColumn("grid", F.explode(grids)).select(
        "vehicle",
        "grid",
        to_grid_cell(start).alias("cell"),
        F.pmod(F.hash("file"), F.lit(OVERLAP_SALTS)).alias("salt"),
        F.struct("start", "file", "end").alias("later"),
    )
    later_span = F.col("later")
    return (
        indexed_spans.join(
            hint_shuffle_join(start_probes), ["vehicle", "grid", "cell", "salt"]
        )
        .filter(
            (F.struct("start", "file", "end") < later_span)
            & (later_span["start"] < end)
        )
        .select(
            "vehicle",
            F.least("file", later_span["file"]).alias("file_a"),
            F.greatest("file", later_span["file"]).alias("file_b"),
            later_span["start"].alias("start"),
            F.least(end, later_span["end"]).alias("end"),
        )
    )


def _merge_within_groups(
    intervals: DataFrame,
    group_keys: Sequence[str],
    max_gap: int,
    measures: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*group_keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        intervals.withColumn(
            "_opens", F.when(F.col("start") - prev_max_end <= max_gap, 0).otherwise(1)
        )
        .withColumn("_chain", F.sum("_opens").over(window))
        .groupBy(*group_keys, "_chain")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .drop("_chain")
    )


def merge_intervals(
    intervals: DataFrame, max_gap: int, measures: Mapping[str, Column]
) -> DataFrame:
    """Merge each vehicle's intervals that overlap or are at most ``max_gap`` apart.

    ``measures`` maps additional columns to aggregates over those columns, which must be safe to re-aggregate.
    Intervals are first merged within their start day, so the size of each vehicle's partition is bounded
    by the date range rather than the number of intervals.
    """
    daily = _merge_within_groups(
        intervals.withColumn("_day", floor_to(F.col("start"), DAY)),
        ["vehicle", "_day"],
        max_gap,
        measures,
    )
    return _merge_within_groups(daily, ["vehicle"], max_gap, measures)


def add_event_window_stats(
    events: DataFrame, readings: DataFrame, radius: int
) -> DataFrame:
    """Add to each event the count, min, max and mean of its vehicle's readings within ``radius`` microseconds.

    Both inputs have ``vehicle`` and ``micros``; ``readings`` also has ``reading``, and events must be
    distinct. Time is split into blocks one window long, so each window is a suffix of one block plus a
    prefix of the next. Running aggregates compute both without a range join between events and readings.
    """
    width = 2 * radius + 1
    micros = F.col("micros")
    reading = F.col("reading")
    side = F.col("side")
    # Windows are half-open, [micros - radius, micros + radius + 1), so their bounds sort before readings on ties.
    window_bounds = events.select(
        "vehicle",
        F.struct(*events.columns).alias("event"),
        F.posexplode(F.array(micros - radius, micros + radius + 1)).alias(
            "side", "micros"
        ),
    )
    combined = window_bounds.unionByName(
        readings.withColumn("side", F.lit(2)), allowMissingColumns=True
    )

    block_window = Window.partitionBy("vehicle", "block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = block_window.orderBy(micros, side)
    suffix_window = block_window.orderBy(micros.desc(), side.desc())
    partial_aggs = {
        "n": F.count(reading),
        "low": F.min(reading),
        "high": F.max(reading),
        "total": F.sum(reading),
    }
    return (
        combined.withColumn("block", floor_to(micros, width))
        .withColumns(
            {
                name: F.when(side == 0, agg.over(suffix_window)).otherwise(
                    agg.over(prefix_window)
                )
                for name, agg in partial_aggs.items()
            }
        )
        .filter(F.col("event").isNotNull())
        .select("event.*", *partial_aggs)
        .groupBy(*events.columns)
        .agg(
            F.sum("n").alias("n_readings"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            F.try_divide(F.sum("total"), F.sum("n")).alias("mean_value"),
        )
    )
