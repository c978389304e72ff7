"""Validate fitted models against NumPy reference implementations and held-out data."""

import random
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from signalyard.operators import clustering
from signalyard.operators.clustering import with_clusters
from signalyard.operators.linear_models import fit_least_squares, squared_mahalanobis
from signalyard.plans import catalog, models
from tests.support.compare import assert_rows_equal, query_rows, collect_rows
from tests.support.odd_data import write_tables

TEMPERATURES_SQL = """
    SELECT file, t, max(reading) FILTER (channel = 'OilTemp') AS oil, max(reading) FILTER (channel = 'Coolant') AS x,
           max(reading) FILTER (channel = 'GearboxTemp') AS y, max(reading) FILTER (channel = 'AxleTemp1') AS z
    FROM readings GROUP BY file, t HAVING x + y + z IS NOT NULL
"""
XYZ_SCHEMA = "x double, y double, z double"


def assert_well_clustered(points: np.ndarray, labels: np.ndarray) -> None:
    stddev = points.std(axis=0)
    scaled = (points - points.mean(axis=0)) / np.where(stddev > 0, stddev, 1)

    def squared_centroid_distances(assignment):
        centroids = np.array(
            [
                scaled[assignment == label].mean(axis=0)
                for label in np.unique(assignment)
            ]
        )
        return ((scaled[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed):
        rng = np.random.default_rng(seed)
        centroids = scaled[:1]
        for _ in range(5):
            weights = ((scaled[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(scaled, p=weights / weights.sum())]
            )
        distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
        assignment = None
        while not np.array_equal(assignment, assignment := distances.argmin(axis=1)):
            distances = squared_centroid_distances(assignment)
        return distances.min(axis=1).sum()

    assert set(labels) == {1, 2, 3, 4, 5, 6}
    assert np.all(
        np.diff([points[labels == label, 0].mean() for label in range(1, 7)]) >= -1e-9
    )
    distances = squared_centroid_distances(labels)
    assert (distances.argmin(axis=1) == labels - 1).mean() >= 0.97
    assert distances[np.arange(len(labels)), labels - 1].sum() <= 1.25 * min(
        map(compute_kmeans_cost, range(10))
    )


def test_operating_modes(spark, data_dir):
    sql = """
        SELECT r.file, r.t, s.reading AS speed, r.reading AS rpm, q.reading AS torque
        FROM (FROM readings WHERE channel = 'Rpm') r
        ASOF JOIN (FROM readings WHERE channel = 'Speed') s ON s.file = r.file AND s.t <= r.t
        ASOF JOIN (FROM readings WHERE channel = 'Torque') q ON q.file = r.file AND q.t <= r.t
        WHERE r.t - s.t <= 2 AND r.t - q.t <= 2
    """
    rows = collect_rows(models.operating_modes(spark, data_dir))
    assert_rows_equal([row[:5] for row in rows], query_rows(sql, data_dir))
    assert_well_clustered(
        np.array([row[2:5] for row in rows]), np.array([row[5] for row in rows])
    )


def test_clustering_handles_outlier_that_collapses_inliers_into_one_grid_cell(spark):
    rng = random.Random(2)
    points = [(rng.random(), rng.random(), 7.0) for _ in range(300)] + [(1e4, 1e4, 7.0)]
    rows = np.array(
        collect_rows(
            with_clusters(
                spark.createDataFrame(points, XYZ_SCHEMA).checkpoint(),
                list("xyz"),
                6,
                "label",
            )
        )
    )
    assert_well_clustered(rows[:, :3], rows[:, 3].astype(int))


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        with_clusters(
            spark.createDataFrame([(0.1, 0.0, 0.0), (0.7, 0.0, 0.0)], XYZ_SCHEMA),
            list("xyz"),
            2,
            "label",
        )


def test_fewer_distinct_points_than_clusters(spark):
    points_df = spark.createDataFrame(
        [(0.1, 0.0, 0.0)] * 3 + [(0.7, 0.0, 0.0)] * 7, XYZ_SCHEMA
    )
    assert_rows_equal(
        with_clusters(points_df, list("xyz"), 6, "label")
        .select("x", "label")
        .distinct(),
        [(0.1, 1), (0.7, 2)],
    )


def test_estimate_oil_temperature(spark, data_dir):
    split_expr = "CASE WHEN oil IS NULL THEN 'fill' WHEN start_time < '2024-11-01 00:00:00+00' THEN 'train' ELSE 'test' END"
    sql = f"SELECT file, t, {split_expr}, oil, x, y, z FROM ({TEMPERATURES_SQL}) JOIN recordings USING (file)"
    points = query_rows(sql, data_dir)
    assert {row[2] for row in points} == {"fill", "train", "test"}
    training_data = np.array(
        [(1, *row[4:], row[3]) for row in points if row[2] == "train"]
    )
    weights = np.linalg.lstsq(training_data[:, :-1], training_data[:, -1])[0]
    expected = [(*row[:4], float(weights @ (1, *row[4:]))) for row in points]
    assert_rows_equal(models.estimate_oil_temperature(spark, data_dir), expected)


def test_oil_temperature_model_beats_mean_baseline_on_test_split(spark, fleet_dir):
    holdout_df = models.estimate_oil_temperature(spark, fleet_dir).filter(
        "data_split = 'test'"
    )
    actual, predicted = np.array(
        collect_rows(holdout_df.select("actual", "predicted"))
    ).T
    assert np.sqrt(np.mean((actual - predicted) ** 2)) < actual.std()


def test_thermal_anomaly_scores(spark, data_dir):
    rows = query_rows(TEMPERATURES_SQL + " AND oil IS NOT NULL", data_dir)
    files = np.array([row[0] for row in rows])
    points = np.array([row[2:] for row in rows])
    centred = points - points.mean(axis=0)
    scores = (centred @ np.linalg.inv(np.cov(points.T, bias=True)) * centred).sum(
        axis=1
    )
    scores_by_file = {str(file): scores[files == file] for file in set(files)}
    expected = [
        (file, len(file_scores), float(file_scores.mean()), float(file_scores.max()))
        for file, file_scores in scores_by_file.items()
    ]
    assert_rows_equal(models.thermal_anomaly_scores(spark, data_dir), expected)


@pytest.mark.parametrize(
    "second", [lambda x: 0.1, lambda x: 0.3 * x + 1], ids=["constant", "collinear"]
)
def test_degenerate_features_fit_but_yield_null_mahalanobis_distance(spark, second):
    points_df = spark.createDataFrame(
        [(float(x), second(x), 2.0 * x + 5) for x in range(50)], XYZ_SCHEMA
    )
    fitted_df = points_df.select(
        "x",
        fit_least_squares(points_df, ["x", "y"], "z"),
        squared_mahalanobis(points_df, ["x", "y"]),
    )
    assert_rows_equal(fitted_df, [(float(x), 2.0 * x + 5, None) for x in range(50)])


def test_detects_renamed_channels_in_fleet_data(spark, fleet_dir):
    matches_df = catalog.match_renamed_channels(spark, fleet_dir).select(
        "channel", "new_channel"
    )
    assert_rows_equal(matches_df, [("Steering", "SteerAngle"), ("Yaw", "YAW")])


def test_rename_matching_prefers_signal_similarity_over_name_similarity(
    spark, tmp_path
):
    # Maps each channel to (indices of the recordings that contain it, scale factor, base value, sample rate in Hz).
    signals = {
        "Torque": (range(3), 2.0, 500, 4),
        "Sig17": (range(3, 6), 2.0, 500, 4),
        "Torque2": (range(3, 6), 0.1, 3, 1),
        "TorqueCopy": (range(6), 2.0, 500, 4),
        "Coolant": (range(3), 1.0, 9000, 2),
    }
    start = datetime(2024, 1, 1, tzinfo=UTC)
    files = [f"/a/V1_Data1_F{index}.mf4" for index in range(6)]
    channels, samples = [], []
    for name, (file_indices, factor, base_value, rate) in signals.items():
        channels += [
            (files[index], name, 0, 0, "u", 16, 1, factor, 0.0)
            for index in file_indices
        ]
        samples += [
            (files[i], name, seq, seq / rate, base_value + seq % 9, None, None, True)
            for i in file_indices
            for seq in range(30)
        ]
    folder = write_tables(
        tmp_path,
        recordings=[
            (file, start + timedelta(days=index), None)
            for index, file in enumerate(files)
        ],
        channels=channels,
        samples=samples,
        watch_list=[("Torque", 1, True), ("Coolant", 2, True)],
    )
    assert_rows_equal(
        catalog.match_renamed_channels(spark, folder).select("channel", "new_channel"),
        [("Torque", "Sig17")],
    )
