"""Detect events in one channel and enrich them with channels sampled on other clocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.operators.series import (
    series_by_offset,
    find_runs,
    with_bounded_neighbours,
)


def detect_braking_events(
    wide: DataFrame, threshold: float, max_gap: float
) -> DataFrame:
    """Find runs of two or more ``AccelX`` readings at or below ``threshold``, at most ``max_gap`` apart.

    ``wide`` must also have ``Speed`` and ``Brake``. Every row between two readings of a run is marked
    as part of it, so the other channels are aggregated in the same pass without a range join.
    """
    series = series_by_offset("file")
    accel = F.col("AccelX")
    prev_point = F.col("previous_point")
    next_point = F.col("next_point")
    points = wide.withColumn(
        "point",
        F.when(accel.isNotNull(), F.struct("t", (accel <= threshold).alias("harsh"))),
    )
    is_between_harsh = (
        prev_point["harsh"]
        & next_point["harsh"]
        & (next_point["t"] - prev_point["t"] <= max_gap)
    )
    continues_event = (
        prev_point["harsh"]
        & (accel <= threshold)
        & (F.col("t") - prev_point["t"] <= max_gap)
    )

    # A row is inside an event if it lies between two consecutive harsh readings, or is the second of them.
    # An event's first reading is not marked, which separates adjacent events regardless of sampling.
    flagged = with_bounded_neighbours(
        points, series, max_gap, ["point"], ["point"]
    ).withColumn(
        "inside",
        F.coalesce(
            F.when(accel.isNull(), is_between_harsh).otherwise(continues_event),
            F.lit(False),
        ),
    )
    candidates = flagged.filter(F.col("inside") | (accel <= threshold)).select(
        *wide.columns, "inside"
    )
    runs = find_runs(
        candidates,
        series,
        F.lit(True),
        breaks=~F.col("inside"),
        keep=F.col("n_readings") > 1,
        measures={
            "AccelX": F.min(accel),
            "Speed": F.min_by("Speed", "start_t"),
            "Brake": F.max("Brake"),
        },
    )
    return runs.select(
        "file",
        "start_t",
        "end_t",
        accel.alias("peak_accel"),
        F.col("Speed").alias("speed_before"),
        F.col("Brake").alias("max_brake"),
    )
