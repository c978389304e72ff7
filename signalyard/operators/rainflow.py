"""Four-point rainflow counting for series of any length.

A cycle that closes within a segment also closes in the full series. Segments are therefore counted
in parallel, and only their residues are concatenated and recounted in a tree reduction. A residue first
diverges and then converges strictly, so it has at most two points per distinct value.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalyard.operators.series import series_by_offset
from signalyard.workspace import materialize

SEGMENTS_PER_MERGE = 256


def _find_turning_points(values: np.ndarray) -> np.ndarray:
    """Return the endpoints and every peak and valley, after removing consecutive duplicates."""
    values = values[np.append(True, values[1:] != values[:-1])]
    is_rising = values[1:] > values[:-1]
    is_turning_point = np.ones(len(values), bool)
    is_turning_point[1:-1] = is_rising[1:] != is_rising[:-1]
    return values[is_turning_point]


def _extract_closed_cycles(pieces: pa.Array) -> pa.Array:
    """Return the closed-cycle ranges and the residue for each list of values."""
    results = []
    for segment in pieces:
        residue, ranges = [], []
        for value in _find_turning_points(segment.values.to_numpy()).tolist():
            residue.append(value)
            while len(residue) >= 4:
                a, b, c, d = residue[-4:]
                if abs(b - c) > min(abs(a - b), abs(c - d)):
                    break
                ranges.append(abs(b - c))
                del residue[-3:-1]
        results.append((ranges, residue))
    double_list_type = pa.list_(pa.float64())
    return pa.array(
        results,
        pa.struct([("ranges", double_list_type), ("residue", double_list_type)]),
    )


def count_cycles(readings: DataFrame) -> DataFrame:
    """Return ``file, cycle_range, is_full`` for each full and half cycle in one channel's readings."""
    extract_cycles_udf = F.arrow_udf(
        _extract_closed_cycles, "ranges array<double>, residue array<double>"
    )
    ordered_values = F.flatten(
        F.sort_array(F.collect_list(F.struct("position", "residue")))["residue"]
    )
    sliced = series_by_offset("file").with_slices(readings)
    segments = sliced.select(
        "file",
        "_slice",
        F.col("t").alias("position"),
        F.array("reading").alias("residue"),
    )
    merge_group = F.floor(
        F.row_number().over(Window.partitionBy("file").orderBy("position"))
        / SEGMENTS_PER_MERGE
    )

    cycle_dfs = []
    for parent in (F.col("_slice"), merge_group, F.lit(0)):
        merged = (
            segments.withColumn("parent", parent)
            .groupBy("file", "parent")
            .agg(ordered_values.alias("values"))
        )
        counted = merged.select(
            "file",
            F.col("parent").alias("position"),
            extract_cycles_udf("values").alias("counted"),
        )
        segments = materialize(counted.select("file", "position", "counted.*"))
        cycle_dfs.append(
            segments.select(
                "file",
                F.explode("ranges").alias("cycle_range"),
                F.lit(True).alias("is_full"),
            )
        )

    residue = F.col("residue")
    n_half_cycles = F.size("residue") - 1
    half_cycle_ranges = F.zip_with(
        F.slice(residue, 1, n_half_cycles),
        F.slice(residue, 2, n_half_cycles),
        lambda a, b: F.abs(a - b),
    )
    return reduce(
        DataFrame.union,
        [
            *cycle_dfs,
            segments.select("file", F.explode(half_cycle_ranges), F.lit(False)),
        ],
    )
