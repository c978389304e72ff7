"""Averaged power spectra of irregularly sampled channels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.times import floor_to
from signalyard.operators.metadata import with_vehicle
from signalyard.operators.resample import latest_reading


def compute_mean_spectrum(
    usable_samples: DataFrame, rate_hz: int, size: int, max_age: float
) -> DataFrame:
    """Compute the mean power per vehicle at each positive frequency in one channel's usable samples.

    The channel is resampled to ``rate_hz`` by forward-filling for at most ``max_age`` seconds, then split
    into windows of ``size`` grid points. Incomplete windows are dropped, and no taper is applied.
    """
    n_bins = size // 2

    @F.arrow_udf("array<double>")
    def compute_power(windows: pa.Array) -> pa.Array:
        amplitudes = (
            np.fft.rfft(windows.flatten().to_numpy().reshape(-1, size))[:, 1:] / size
        )
        offsets = np.arange(len(windows) + 1, dtype=np.int32) * n_bins
        return pa.ListArray.from_arrays(offsets, (np.abs(amplitudes) ** 2).ravel())

    t, tick = F.col("t"), F.col("tick")
    resampled = (
        usable_samples.withColumn(
            "tick",
            F.explode(F.sequence(F.ceil(t * rate_hz), F.ceil((t + max_age) * rate_hz))),
        )
        .filter(tick / rate_hz - t <= max_age)
        .groupBy("tick", "file")
        .agg(latest_reading()["reading"].alias("reading"))
    )
    windows = (
        resampled.groupBy(floor_to(tick, size), "file")
        .agg(
            F.sort_array(F.collect_list(F.struct("tick", "reading")))["reading"].alias(
                "window"
            )
        )
        .filter(F.size("window") == size)
    )
    freq_bin = F.col("index") + 1
    return (
        with_vehicle(windows)
        .select(
            "vehicle", F.posexplode(compute_power("window")).alias("index", "power")
        )
        .groupBy(
            "vehicle",
            freq_bin.alias("freq_bin"),
            (freq_bin * rate_hz / size).alias("frequency_hz"),
        )
        .agg(F.count("*").alias("n_windows"), F.avg("power").alias("mean_power"))
    )
