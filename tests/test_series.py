"""Sliced time series operations match a single pass over the full series for any slice length."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from signalyard.operators.series import (
    SeriesSpec,
    find_runs,
    with_duration,
    with_neighbours,
    with_row_number,
)
from tests.support.compare import assert_rows_equal


def _generate_series(key: str, length: int) -> list[tuple]:
    rng, t, rows = random.Random(key), -20.0, []
    for _ in range(length):
        t += rng.choice([0.25, 0.5, 1, 1, 2, 2.25, 40])
        rows.append(
            (key, t, rng.choice([1, 1, 1, 2]), rng.choice([None] * 9 + [len(rows)]))
        )
    return rows


SERIES = [
    _generate_series("long", 400),
    _generate_series("short", 3),
    _generate_series("single", 1),
    _generate_series("", 30),
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(
        sum(SERIES, []), "key string, t double, level int, rare int"
    ).repartition(3)


@pytest.fixture(params=[0.1, 3, 50, 1e9])
def series(request):
    return SeriesSpec(("key",), "t", request.param)


def test_neighbours_skip_nulls_and_empty_slices(rows, series):
    def first_non_null(candidates):
        return next((row[3] for row in candidates if row[3] is not None), None)

    expected = [
        (
            *row,
            series_rows[0][1],
            first_non_null(reversed(series_rows[:i])),
            first_non_null(series_rows[i + 1 :]),
        )
        for series_rows in SERIES
        for i, row in enumerate(series_rows)
    ]
    assert_rows_equal(
        with_neighbours(rows, series, ["rare"], ["rare"]).drop("_slice"), expected
    )


def test_neighbours_when_slice_exceeds_window_buffer(spark):
    t = F.col("t")
    marker_t = F.col("t") - F.col("t") % 70_000
    input_df = spark.range(300_000).select(
        F.lit("a").alias("key"), F.col("id").alias("t")
    )
    sparse_df = input_df.withColumn("rare", F.when(t == marker_t, F.struct(t)))
    result_df = with_neighbours(
        sparse_df, SeriesSpec(("key",), "t", 200_000), ["rare"], ["rare"]
    )
    expected_previous = F.when(t > marker_t, marker_t).when(t > 0, marker_t - 70_000)
    expected_next = F.when(t < 280_000, marker_t + 70_000)
    is_correct = F.col("previous_rare.t").eqNullSafe(expected_previous) & F.col(
        "next_rare.t"
    ).eqNullSafe(expected_next)
    assert result_df.filter(is_correct).count() == 300_000


def test_row_numbers(rows, series):
    expected = [
        (*row, row_number)
        for series_rows in SERIES
        for row_number, row in enumerate(series_rows, 1)
    ]
    assert_rows_equal(with_row_number(rows, series, "number", start=1), expected)


def test_durations(rows, series):
    gaps = [
        (*row[:2], next_row[1] - row[1])
        for series_rows in SERIES
        for row, next_row in zip(series_rows, [*series_rows[1:], series_rows[-1]])
    ]
    expected = [(key, t, gap if gap <= 2 else 0.0) for key, t, gap in gaps]
    assert_rows_equal(
        with_duration(rows, series, 2).select("key", "t", "duration"), expected
    )


@pytest.mark.parametrize("max_gap", [2, float("inf")])
def test_runs(rows, series, max_gap):
    expected = []
    for series_rows in SERIES:
        run_ids = [0]
        for previous_row, row in zip(series_rows, series_rows[1:]):
            run_ids.append(
                run_ids[-1]
                + (row[2] != previous_row[2] or row[1] - previous_row[1] > max_gap)
            )
        previous_run = None, None
        for _, group in groupby(zip(run_ids, series_rows), key=lambda pair: pair[0]):
            run = [row for _, row in group]
            (key, start, level, rare), end = run[0], run[-1][1]
            if len(run) >= 2:
                expected.append((key, start, end, len(run), level, *previous_run, rare))
            previous_run = level, end

    measures = {"rare": F.min_by("rare", "start_t")}
    runs_df = find_runs(
        rows,
        series,
        F.col("level"),
        max_gap,
        keep=F.col("n_readings") >= 2,
        measures=measures,
    )
    assert_rows_equal(runs_df, expected)
