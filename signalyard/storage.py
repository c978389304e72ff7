"""File access from executor tasks, for any filesystem that Arrow supports."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from signalyard.operators.expand import flat_map_rows, spread

# Options for Spark's built-in readers and writers. Hadoop's default local filesystem keeps a checksum
# file next to each file, and cannot build the checksum path if the file name contains a colon.
RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with Spark's default scheme and working directory, so that tasks resolve it the same way."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``, as resolved by Spark."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or folder at ``path``, or 0 if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        filesystem.getContentSummary(hadoop_path).getLength()
        if filesystem.exists(hadoop_path)
        else 0
    )


class Folder:
    """A root folder that tasks can list, read and write. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.uri = qualify_path(spark, path)
        self._store: tuple[fs.FileSystem, str] | None = None

    def _locate(self, path: str) -> tuple[fs.FileSystem, str]:
        if self._store is None:
            scheme, _, location = self.uri.partition(":")
            self._store = fs.FileSystem.from_uri(
                f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
            )
        filesystem, root = self._store
        return filesystem, f"{root}/{path}".rstrip("/")

    def entries(self, path: str) -> list[fs.FileInfo]:
        """List the entries in ``path``, if it exists. As in Spark, names starting with a dot or underscore are skipped."""
        filesystem, folder = self._locate(path)
        file_infos = filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
        return [entry for entry in file_infos if entry.base_name[0] not in "._"]

    def folders(self, path: str) -> list[str]:
        return [entry.base_name for entry in self.entries(path) if not entry.is_file]

    def files(self, path: str) -> list[str]:
        return [entry.base_name for entry in self.entries(path) if entry.is_file]

    def top_folders(self, spark: SparkSession, include_root: bool = False) -> DataFrame:
        """Return the immediate subfolders in a ``top`` column, repartitioned across the cluster."""

        def list_top_folders(_: int) -> Iterator[tuple]:
            return zip([""] * include_root + self.folders(""))

        names = flat_map_rows(
            spark.range(1, numPartitions=1),
            list_top_folders,
            ["id"],
            "top string",
            drop=["id"],
        )
        return spread(names, "top")

    def open(self, path: str) -> pa.NativeFile:
        filesystem, file = self._locate(path)
        return filesystem.open_input_file(file)

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Write a file atomically, so that it appears at ``path`` only once it is complete.

        Each attempt writes to its own hidden temporary file, so lost, retried and speculative tasks are safe.
        """
        filesystem, file = self._locate(path)
        folder = os.path.dirname(file)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        filesystem.create_dir(folder)
        try:
            with filesystem.open_output_stream(
                temp_path, buffer_size=1 << 20
            ) as stream:
                yield stream
            filesystem.move(temp_path, file)
        except Exception:
            with suppress(OSError):
                filesystem.delete_file(temp_path)
            raise
