"""Models trained on archived readings from the whole fleet."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.archive import Archive
from signalyard.operators.clustering import with_clusters
from signalyard.operators.fill import forward_fill
from signalyard.operators.linear_models import fit_least_squares, squared_mahalanobis
from signalyard.operators.metadata import with_wall_clock
from signalyard.session import with_sized_tasks
from signalyard.workspace import materialize

FEATURE_CHANNELS = ["Coolant", "GearboxTemp", "AxleTemp1"]
TEMPERATURE_CHANNELS = ["OilTemp", *FEATURE_CHANNELS]
TRAINING_END = datetime(2024, 11, 1, tzinfo=UTC)


@with_sized_tasks
def operating_modes(
    spark: SparkSession, data_dir: str, modes: int = 6, max_age: float = 2
) -> DataFrame:
    """Cluster speed, engine speed and torque into operating modes, and assign a mode to each timestamp.

    Modes are numbered in ascending order of speed.
    """
    wide_df = Archive(spark, data_dir).aligned_readings(["Speed", "Rpm", "Torque"])
    features = ["speed", "rpm", "torque"]
    points = (
        forward_fill(wide_df, ["Speed", "Torque"], max_age)
        .dropna()
        .toDF("file", "t", *features)
    )
    return with_clusters(materialize(points), features, modes, "mode_id")


@with_sized_tasks
def estimate_oil_temperature(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the oil temperature from the other temperatures using linear regression.

    Recordings that started before ``training_end`` form the ``train`` split and the rest the ``test``
    split. Rows without an oil temperature form the ``fill`` split, which the model is meant to impute.
    """
    archive = Archive(spark, data_dir)
    points = archive.aligned_readings(TEMPERATURE_CHANNELS).dropna(
        subset=FEATURE_CHANNELS
    )
    is_training_period = F.col("start_time") < training_end
    split = (
        F.when(F.col("OilTemp").isNull(), "fill")
        .when(is_training_period, "train")
        .otherwise("test")
    )
    dataset = materialize(
        with_wall_clock(points, archive.recordings).select(
            "file", "t", split.alias("data_split"), *TEMPERATURE_CHANNELS
        )
    )
    predicted = fit_least_squares(
        dataset.filter("data_split = 'train'"), FEATURE_CHANNELS, "OilTemp"
    )
    return dataset.select(
        "file",
        "t",
        "data_split",
        F.col("OilTemp").alias("actual"),
        predicted.alias("predicted"),
    )


@with_sized_tasks
def thermal_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each recording by the squared Mahalanobis distance of its temperatures from the fleet distribution."""
    points = materialize(
        Archive(spark, data_dir).aligned_readings(TEMPERATURE_CHANNELS).dropna()
    )
    return (
        points.withColumn("score", squared_mahalanobis(points, TEMPERATURE_CHANNELS))
        .groupBy("file")
        .agg(
            F.count("*").alias("n_points"),
            F.avg("score").alias("mean_score"),
            F.max("score").alias("max_score"),
        )
    )
