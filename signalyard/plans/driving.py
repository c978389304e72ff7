"""Reports on vehicle usage, driving behaviour and location."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalyard.archive import Archive
from signalyard.functions.times import SECOND, utc_date
from signalyard.functions.values import floor_to_multiple
from signalyard.operators import events, intervals, places
from signalyard.operators.bounded import hint_shuffle_join
from signalyard.operators.conversion import select_channels, to_readings
from signalyard.operators.dedupe import SERIES_KEY
from signalyard.operators.fill import forward_fill
from signalyard.operators.median import value_distribution
from signalyard.operators.metadata import with_vehicle
from signalyard.operators.rainflow import count_cycles
from signalyard.operators.resample import build_vehicle_series
from signalyard.operators.series import (
    series_by_offset,
    series_by_wall_clock,
    find_runs,
    with_duration,
)
from signalyard.operators.spectrum import compute_mean_spectrum
from signalyard.session import with_sized_tasks
from signalyard.workspace import materialize

# Limits on how long a reading is forward-filled to other channels' timestamps, and on its own duration.
MAX_AGE_SECONDS = 2
MAX_DURATION_SECONDS = 5


@with_sized_tasks
def stitch_trips(spark: SparkSession, data_dir: str, max_pause: int = 120) -> DataFrame:
    """Sessionize each vehicle's recordings into trips, splitting at gaps longer than ``max_pause`` seconds."""
    archive = Archive(spark, data_dir)
    spans = intervals.compute_recording_spans(
        archive.samples, archive.recordings
    ).withColumns({"n_recordings": F.lit(1), "opener": F.struct("start", "file")})
    aggregations = {"n_recordings": F.sum("n_recordings"), "opener": F.min("opener")}
    return intervals.merge_intervals(spans, max_pause * SECOND, aggregations).select(
        "vehicle",
        F.timestamp_micros("start").alias("trip_start"),
        F.timestamp_micros("end").alias("trip_end"),
        "n_recordings",
        F.col("opener.file").alias("first_file"),
    )


@with_sized_tasks
def vehicle_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logged time, moving time, distance and top speed per vehicle and UTC day.

    Time covered by overlapping recordings is counted once.
    """
    archive = Archive(spark, data_dir)
    speeds = build_vehicle_series(archive.dated_usable(["Speed"]))
    speed = F.col("reading")
    duration = F.col("duration")
    return (
        with_duration(
            speeds, series_by_wall_clock("vehicle"), MAX_DURATION_SECONDS * SECOND
        )
        .groupBy("vehicle", utc_date(F.col("micros")).alias("usage_day"))
        .agg(
            (F.sum(duration) / SECOND).alias("logged_seconds"),
            (F.sum(F.when(speed > 0, duration).otherwise(0)) / SECOND).alias(
                "moving_seconds"
            ),
            (F.sum(speed * duration) / (3600 * SECOND)).alias("distance_km"),
            F.max(speed).alias("max_speed"),
        )
    )


@with_sized_tasks
def state_episodes(
    spark: SparkSession,
    data_dir: str,
    channels: Sequence[str] = ("Cruise", "Gear", "BrakeSwitch", "LookAhead"),
    max_gap: float = 10,
) -> DataFrame:
    """Run-length encode state channels into labelled episodes, each with its immediately preceding state."""
    archive = Archive(spark, data_dir)
    readings = to_readings(archive.usable(channels), "raw_int").withColumnRenamed(
        "raw_int", "code"
    )
    episodes = find_runs(
        readings,
        series_by_offset(*SERIES_KEY),
        F.col("reading"),
        max_gap,
        measures={"code": F.min_by("code", "start_t")},
    )
    labels = select_channels(archive.value_labels, channels)
    return episodes.join(
        hint_shuffle_join(labels), [*SERIES_KEY, "code"], "left"
    ).select(
        *SERIES_KEY,
        "start_t",
        "end_t",
        "n_readings",
        F.col("state").alias("state_value"),
        F.col("label").alias("state_label"),
        F.when(
            F.col("start_t") - F.col("previous_t") <= max_gap, F.col("previous_state")
        ).alias("previous_value"),
    )


@with_sized_tasks
def harsh_braking_events(
    spark: SparkSession, data_dir: str, threshold: float = -3, max_gap: float = 1
) -> DataFrame:
    """Detect sustained hard deceleration, with the speed before each event and brake pedal use during it."""
    wide_df = Archive(spark, data_dir).aligned_readings(["AccelX", "Speed", "Brake"])
    return events.detect_braking_events(
        forward_fill(wide_df, ["Speed"], MAX_AGE_SECONDS), threshold, max_gap
    )


@with_sized_tasks
def engine_load_map(
    spark: SparkSession, data_dir: str, rpm_step: int = 100, torque_step: int = 200
) -> DataFrame:
    """Build each vehicle's load map: the dwell time per engine speed and torque bin."""
    wide_df = Archive(spark, data_dir).aligned_readings(["Rpm", "Torque"])
    engine_readings = forward_fill(wide_df, ["Torque"], MAX_AGE_SECONDS).dropna(
        subset=["Rpm"]
    )
    load_bins = (
        with_vehicle(
            with_duration(
                engine_readings, series_by_offset("file"), MAX_DURATION_SECONDS
            ).dropna()
        )
        .groupBy(
            "vehicle",
            floor_to_multiple(F.col("Rpm"), rpm_step).alias("rpm_bin"),
            floor_to_multiple(F.col("Torque"), torque_step).alias("torque_bin"),
        )
        .agg(F.count("*").alias("n_points"), F.sum("duration").alias("dwell_seconds"))
    )
    total_dwell = F.sum("dwell_seconds").over(Window.partitionBy("vehicle"))
    return load_bins.withColumn(
        "dwell_share", F.try_divide("dwell_seconds", total_dwell)
    )


@with_sized_tasks
def torque_rainflow(
    spark: SparkSession, data_dir: str, range_step: int = 100
) -> DataFrame:
    """Count each vehicle's torque load cycles by range, for durability estimates."""
    return (
        with_vehicle(count_cycles(Archive(spark, data_dir).readings(["Torque"])))
        .groupBy(
            "vehicle",
            floor_to_multiple(F.col("cycle_range"), range_step).alias("range_bin"),
        )
        .agg(
            F.count_if("is_full").alias("full_cycles"),
            F.count_if(~F.col("is_full")).alias("half_cycles"),
        )
    )


@with_sized_tasks
def acceleration_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean spectrum of longitudinal acceleration per vehicle, to detect driveline oscillation."""
    return compute_mean_spectrum(
        Archive(spark, data_dir).usable(["AccelX"]), rate_hz=4, size=64, max_age=1
    )


@with_sized_tasks
def road_grade_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate road grade and speed per geographic grid cell across the fleet."""
    required_channels = ["Latitude", "Longitude", "Grade"]
    wide_df = forward_fill(
        Archive(spark, data_dir).aligned_readings([*required_channels, "Speed"]),
        ["Speed"],
        MAX_AGE_SECONDS,
    )
    points = places.with_grid_cell(
        with_vehicle(wide_df.dropna(subset=required_channels))
    )
    points = materialize(
        points.select(
            *places.CELL_COLUMNS, "vehicle", F.col("Grade").alias("grade"), "Speed"
        )
    )
    traffic_stats = points.groupBy(*places.CELL_COLUMNS).agg(
        F.count_distinct("vehicle").alias("n_vehicles"),
        F.avg("Speed").alias("mean_speed"),
    )
    cells = value_distribution(points, places.CELL_COLUMNS, "grade").join(
        hint_shuffle_join(traffic_stats), places.CELL_COLUMNS
    )
    return cells.select(
        *places.CELL_COLUMNS,
        F.col("n").alias("n_points"),
        "n_vehicles",
        "median_grade",
        "mean_speed",
    )


@with_sized_tasks
def stop_sites(spark: SparkSession, data_dir: str, max_speed: float = 1) -> DataFrame:
    """Find depots and other sites where vehicles are stationary by clustering adjacent grid cells."""
    wide_df = Archive(spark, data_dir).aligned_readings(
        ["Latitude", "Longitude", "Speed"]
    )
    stationary_points = (
        forward_fill(wide_df, ["Speed"], MAX_AGE_SECONDS)
        .dropna()
        .filter(F.col("Speed") < max_speed)
    )
    return places.find_sites(with_vehicle(stationary_points))
