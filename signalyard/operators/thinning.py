"""Downsample time series with Douglas-Peucker line simplification (Douglas and Peucker, 1973).

Each series is split into segments that are simplified independently, so each must retain its endpoints.
A merge pass then drops the endpoints that linear interpolation can reconstruct. Instead of the full
readings, it uses an *error envelope* of each segment's first and last span (the interval between two
retained points): the maximum deviation above and below a line, sampled at several slopes.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.operators.dedupe import SERIES_KEY
from signalyard.operators.series import series_by_offset
from signalyard.workspace import materialize

PIECE_READINGS = 20_000

# Offsets from a span's own rise, in multiples of the tolerance. Beyond +/-2, a line cannot fit both endpoints.
_SLOPE_OFFSETS = np.linspace(-2, 2, 17)
_BOUNDARY_SCHEMA = "array<struct<t: double, reading: double, is_end: boolean, above: array<double>, below: array<double>>>"
_DOUBLE = pa.float64()
_DOUBLES = pa.list_(pa.float64())
_BOUNDARY_POINT_TYPE = pa.struct(
    {
        "t": _DOUBLE,
        "reading": _DOUBLE,
        "is_end": pa.bool_(),
        "above": _DOUBLES,
        "below": _DOUBLES,
    }
)


def _douglas_peucker_mask(
    t: np.ndarray, values: np.ndarray, tolerance: np.ndarray, keep: np.ndarray
) -> np.ndarray:
    """Update and return the ``keep`` mask, splitting spans at their maximum error until all are within tolerance."""
    candidates = np.flatnonzero(~keep)
    while len(candidates):
        kept_indices = np.flatnonzero(keep)
        span_ids = np.searchsorted(kept_indices, candidates)
        left = kept_indices[span_ids - 1]
        right = kept_indices[span_ids]
        fraction = (t[candidates] - t[left]) / (t[right] - t[left])
        error = np.abs(
            values[candidates]
            - (values[left] + (values[right] - values[left]) * fraction)
        )

        span_starts = np.flatnonzero(np.diff(span_ids, prepend=0))
        max_error = np.repeat(
            np.maximum.reduceat(error, span_starts),
            np.diff(span_starts, append=len(error)),
        )
        exceeds_tolerance = max_error > tolerance[candidates]
        # Break ties with the middle peak; otherwise a periodic signal would need one iteration per peak.
        is_max_error = exceeds_tolerance & (error >= max_error * (1 - 1e-9))
        splits = np.flatnonzero(is_max_error)
        splits = splits[np.diff(candidates[splits], prepend=-2) > 1]
        _, starts, counts = np.unique(
            span_ids[splits], return_index=True, return_counts=True
        )
        keep[candidates[splits[starts + (counts - 1) // 2]]] = True
        candidates = candidates[exceeds_tolerance & ~keep[candidates]]
    return keep


def _summarize_boundary(
    t: np.ndarray, values: np.ndarray, kept_indices: np.ndarray, tolerance: float
) -> list[tuple]:
    """Return a segment's first two and last two retained points, each with the error envelope of the next span."""
    boundary_points = []
    for index in sorted(
        {0, 1, len(kept_indices) - 2, len(kept_indices) - 1}
        & set(range(len(kept_indices)))
    ):
        start = kept_indices[index]
        end = kept_indices[min(index + 1, len(kept_indices) - 1)]
        fraction = (t[start + 1 : end] - t[start]) / (t[end] - t[start])
        rises = values[end] - values[start] + tolerance * _SLOPE_OFFSETS
        residuals = values[start + 1 : end] - values[start] - np.outer(rises, fraction)
        envelope = residuals.max(axis=1, initial=0), (-residuals).max(axis=1, initial=0)
        boundary_points.append(
            (t[start], values[start], index in (0, len(kept_indices) - 1), *envelope)
        )
    return boundary_points


def _simplify_segments(
    pieces: pa.Array, tolerances: pa.Array, are_cut: pa.Array
) -> pa.Array:
    """Simplify each segment, given as a list of ``(t, reading)`` points.

    Segments split from a longer series omit their endpoints and return a boundary summary (``rim``) instead.
    """
    points = pieces.flatten()
    sizes = pieces.value_lengths().to_numpy()
    end_offsets = np.cumsum(sizes)
    keep = np.zeros(len(points), bool)
    keep[end_offsets - sizes] = keep[end_offsets - 1] = True
    t, values = (points.field(name).to_numpy() for name in ("t", "reading"))
    keep = _douglas_peucker_mask(
        t, values, np.repeat(tolerances.to_numpy(), sizes), keep
    )

    boundaries = [None] * len(pieces)
    for index in np.flatnonzero(are_cut).tolist():
        start = end_offsets[index] - sizes[index]
        end = end_offsets[index]
        boundaries[index] = _summarize_boundary(
            t,
            values,
            start + np.flatnonzero(keep[start:end]),
            tolerances[index].as_py(),
        )
        keep[[start, end - 1]] = False
    offsets = np.append(0, np.cumsum(keep)[end_offsets - 1]).astype(np.int32)
    kept_points = pa.ListArray.from_arrays(offsets, points.filter(keep))
    return pa.StructArray.from_arrays(
        [kept_points, pa.array(boundaries, pa.list_(_BOUNDARY_POINT_TYPE))],
        ["kept", "rim"],
    )


def _select_required_endpoints(rim: list[dict], tolerance: float) -> list[dict]:
    """Return a series' first and last points, plus the segment endpoints needed to stay within tolerance."""
    t, values = np.array([(point["t"], point["reading"]) for point in rim]).T
    required_indices = {0, len(rim) - 1}
    spans = list(
        pairwise(
            sorted(
                required_indices
                | {index for index, point in enumerate(rim) if not point["is_end"]}
            )
        )
    )
    while spans:
        first, last = spans.pop()
        if last - first < 2:
            continue
        deviations = (
            np.interp(t[first : last + 1], t[[first, last]], values[[first, last]])
            - values[first : last + 1]
        )
        # The envelope is convex in the slope offset, so interpolating it gives an upper bound on the error.
        errors = (
            max(
                np.interp(slope_offset, tolerance * _SLOPE_OFFSETS, point["above"])
                - deviation,
                np.interp(slope_offset, tolerance * _SLOPE_OFFSETS, point["below"])
                + deviation,
            )
            for point, deviation, slope_offset in zip(
                rim[first:last], deviations, np.diff(deviations)
            )
        )
        if np.abs(deviations).max() > tolerance or any(
            error > tolerance for error in errors
        ):
            split_index = first + 1 + np.abs(deviations[1:-1]).argmax()
            required_indices.add(split_index)
            spans += [(first, split_index), (split_index, last)]
    return [rim[index] for index in required_indices]


def _merge_segments(rims: pa.Array, tolerances: pa.Array) -> pa.Array:
    return pa.array(
        map(_select_required_endpoints, rims.to_pylist(), tolerances.to_pylist()),
        pa.list_(_BOUNDARY_POINT_TYPE),
    )


def simplify_readings(readings: DataFrame, relative_tolerance: float) -> DataFrame:
    """Downsample each series to a subset from which linear interpolation can reconstruct all readings.

    The error is at most ``relative_tolerance`` times the series' value range. Both endpoints are always retained.
    """
    series = series_by_offset(*SERIES_KEY)
    sliced_df = series.sliced(readings)
    slice_aggs = {
        "size": F.count("*"),
        "low": F.min("reading"),
        "high": F.max("reading"),
    }
    segment_columns = {
        "piece": F.floor(
            (F.sum("size").over(series.across_slices) - F.col("size")) / PIECE_READINGS
        ),
        "tolerance": relative_tolerance
        * (F.max("high").over(series.whole) - F.min("low").over(series.whole)),
        "is_cut": F.sum("size").over(series.whole) > PIECE_READINGS,
    }
    simplify_udf = F.arrow_udf(
        _simplify_segments,
        f"kept array<struct<t: double, reading: double>>, rim {_BOUNDARY_SCHEMA}",
    )
    segments = materialize(
        sliced_df.join(
            series.summaries(sliced_df, slice_aggs, segment_columns), series.slice_keys
        )
        .groupBy(*SERIES_KEY, *segment_columns)
        .agg(F.sort_array(F.collect_list(F.struct("t", "reading"))).alias("points"))
        .select(
            *SERIES_KEY,
            "tolerance",
            simplify_udf("points", "tolerance", "is_cut").alias("thinned"),
        )
    )
    split_series = segments.filter(F.col("thinned.rim").isNotNull()).groupBy(
        *SERIES_KEY, "tolerance"
    )
    boundaries = split_series.agg(
        F.sort_array(F.flatten(F.collect_list("thinned.rim"))).alias("rim")
    )
    endpoints = boundaries.select(
        *SERIES_KEY,
        F.inline(F.arrow_udf(_merge_segments, _BOUNDARY_SCHEMA)("rim", "tolerance")),
    )
    return segments.select(*SERIES_KEY, F.inline("thinned.kept")).union(
        endpoints.select(*SERIES_KEY, "t", "reading")
    )
