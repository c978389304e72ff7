"""Scratch storage for intermediate results, kept in a shared directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="signalyard-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and return a DataFrame backed by a reliable checkpoint."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def remove_scratch_folder(spark: SparkSession, scratch_dir: str) -> None:
    """Recursively delete a scratch directory. Use only on a uniquely named directory that the caller just wrote."""
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def scratch_table(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Write ``df`` to a new scratch directory, yield a DataFrame that reads it, and delete the directory on exit.

    Use this for results as large as the input, whose cleanup should not wait for a retention policy.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, label)
    try:
        df.write.parquet(scratch_dir, compression="zstd")
        yield spark.read.schema(df.schema).parquet(scratch_dir)
    finally:
        remove_scratch_folder(spark, scratch_dir)
