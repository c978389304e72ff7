"""Check reports with no SQL equivalent against sequential reference algorithms and their error bounds."""

import statistics
from collections import Counter, defaultdict

import numpy as np
import pyarrow.compute as pc
import pytest

from signalyard.operators import rainflow, thinning
from signalyard.plans import driving, timelines
from tests.support.compare import assert_rows_equal, query_rows, collect_rows

READINGS_SCHEMA = "file string, channel string, t double, reading double"


def group_by_key(rows, n_keys: int) -> dict[tuple, np.ndarray]:
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[:n_keys]].append(row[n_keys:])
    return {key: np.array(values) for key, values in groups.items()}


def naive_cycles(values) -> list[tuple[float, bool]]:
    values = [
        value for i, value in enumerate(values) if i == 0 or value != values[i - 1]
    ]
    turning_points = [
        b for a, b, c in zip(values, values[1:], values[2:]) if (b - a) * (c - b) < 0
    ]
    points, cycles, i = values[:1] + turning_points + values[1:][-1:], [], 0
    while i + 3 < len(points):
        a, b, c, d = points[i : i + 4]
        if abs(b - c) <= abs(a - b) and abs(b - c) <= abs(c - d):
            cycles.append((abs(b - c), True))
            points, i = points[: i + 1] + points[i + 3 :], 0
        else:
            i += 1
    return cycles + [(abs(a - b), False) for a, b in zip(points, points[1:])]


def test_torque_rainflow(spark, data_dir):
    torque_rows = query_rows(
        "SELECT vehicle, file, t, reading FROM readings WHERE channel = 'Torque'",
        data_dir,
    )
    counts = defaultdict(Counter)
    for (vehicle, _), points in group_by_key(torque_rows, 2).items():
        for cycle_range, is_full in naive_cycles(points[:, 1].tolist()):
            counts[vehicle, int(cycle_range // 100 * 100)][is_full] += 1
    assert_rows_equal(
        driving.torque_rainflow(spark, data_dir),
        [(*key, n[True], n[False]) for key, n in counts.items()],
    )


def test_closes_cycles_spanning_multiple_days(spark):
    rng = np.random.default_rng(0)
    series = {
        "walk": rng.integers(-3, 4, 3000).cumsum(),
        "ties": rng.integers(0, 4, 3000),
        "flat": [2] * 900,
    }
    series |= {"single": [1], "ramp": range(900)}
    rows = [
        (file, "x", 97.0 * i - 5e4, float(value))
        for file in series
        for i, value in enumerate(series[file])
    ]
    expected = [
        (file, *cycle)
        for file in series
        for cycle in naive_cycles(list(map(float, series[file])))
    ]
    assert_rows_equal(
        rainflow.count_cycles(spark.createDataFrame(rows, READINGS_SCHEMA)), expected
    )


def naive_kept(points: np.ndarray) -> int:
    tolerance = 0.01 * np.ptp(points[:, 1])
    n_retained = min(len(points), 2)
    segments = [points]
    while segments:
        segment = segments.pop()
        errors = np.abs(segment[:, 1] - np.interp(segment[:, 0], *segment[[0, -1]].T))
        if errors.max() > tolerance:
            n_retained += 1
            segments += [segment[: errors.argmax() + 1], segment[errors.argmax() :]]
    return n_retained


def assert_simplified(result, readings, allowance=1.1) -> None:
    originals = group_by_key(readings, 2)
    simplified = group_by_key(collect_rows(result), 2)
    assert originals.keys() == simplified.keys()
    for key, points in originals.items():
        retained = simplified[key]
        assert np.array_equal(retained, points[np.isin(points[:, 0], retained[:, 0])])
        assert np.array_equal(retained[[0, -1]], points[[0, -1]])
        assert (
            np.abs(np.interp(points[:, 0], *retained.T) - points[:, 1]).max()
            <= 0.01 * np.ptp(points[:, 1]) + 1e-9
        )
    assert sum(map(len, simplified.values())) <= allowance * sum(
        map(naive_kept, originals.values())
    )


def test_compress_signals(spark, data_dir):
    sql = "SELECT file, channel, t, reading FROM readings WHERE channel IN ('Speed', 'WheelLeft', 'WheelRight', 'Rpm')"
    assert_simplified(
        timelines.compress_signals(spark, data_dir), query_rows(sql, data_dir)
    )


def test_each_series_meets_simplification_bounds_with_small_chunks(spark, monkeypatch):
    monkeypatch.setattr(thinning, "PIECE_READINGS", 1_000)
    t = np.arange(12_001.0)
    noise = np.random.default_rng(1).normal(size=12_001)
    series = {
        "sawtooth": t % 20,
        "square": t // 50 % 2,
        "walk": noise.cumsum(),
        "flat": 0 * t,
        "single": t[:1],
    }
    series |= {
        "corner": abs(t - 5432),
        "parabola": t**2,
        "noisy ramp": t + 10 * noise,
        "wave": np.sin(t / 900),
    }
    rows = [
        (file, "x", *point)
        for file, values in series.items()
        for point in zip(t.tolist(), values.tolist())
    ]
    simplified = thinning.simplify_readings(
        spark.createDataFrame(rows, READINGS_SCHEMA), 0.01
    ).toArrow()
    for file in series:
        assert_simplified(
            simplified.filter(pc.field("file") == file),
            [row for row in rows if row[0] == file],
            allowance=1.5,
        )


@pytest.mark.parametrize("slope", [0, 0.37])
def test_long_straight_line_simplifies_to_endpoints(spark, slope):
    readings_df = spark.range(1_000_000).selectExpr(
        "'f' file", "'x' channel", "id / 50 t", f"id * {slope}d reading"
    )
    assert_rows_equal(
        thinning.simplify_readings(readings_df, 0.01).select("t"),
        [(0.0,), (999_999 / 50,)],
    )
