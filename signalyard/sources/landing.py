"""Read folders of uploaded recordings using the schema of the ``landing_files`` table."""

from __future__ import annotations

from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.names import RECORDING_EXTENSION
from signalyard.operators.expand import flat_map_rows
from signalyard.storage import RAW_LOCAL_FS_OPTIONS, Folder

RECORDING_GLOB = f"*{RECORDING_EXTENSION}"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _reader_options(glob: str) -> dict[str, str]:
    return {
        "pathGlobFilter": glob,
        "recursiveFileLookup": "true",
        **RAW_LOCAL_FS_OPTIONS,
    }


def _list_matching_files(root: Folder, glob: str, folder: str) -> Iterator[tuple]:
    """Yield the matching files in ``folder``, recursing into subfolders unless it is the root."""
    for entry in root.entries(folder):
        path = f"{folder}/{entry.base_name}".lstrip("/")
        if entry.is_file and fnmatchcase(entry.base_name, glob):
            yield f"{root.uri}/{path}", entry.mtime_ns // 1_000_000 * 1_000, entry.size
        elif folder and not entry.is_file:
            yield from _list_matching_files(root, glob, path)


def list_recordings(
    spark: SparkSession, folder: str, glob: str = RECORDING_GLOB
) -> DataFrame:
    """Recursively list ``path, modification_time, length`` for matching files, including empty ones.

    Subfolders are listed in parallel and no files are opened. Returns an empty DataFrame if nothing matches.
    """
    root = Folder(spark, folder)
    folders = root.top_folders(spark, include_root=True)
    schema = "path string, modification_time timestamp, length bigint"
    return flat_map_rows(
        folders,
        partial(_list_matching_files, root, glob),
        ["top"],
        schema,
        drop=["top"],
    )


def list_empty_recordings(
    spark: SparkSession, folder: str, glob: str = RECORDING_GLOB
) -> DataFrame:
    """List matching zero-byte files, which Spark's ``binaryFile`` source silently skips."""
    return (
        list_recordings(spark, folder, glob)
        .filter("length = 0")
        .withColumn("content", F.lit(b""))
    )


def scan_recordings(
    spark: SparkSession, folder: str, glob: str = RECORDING_GLOB
) -> DataFrame:
    """Recursively read matching files, including empty ones, loading each in full into ``content``."""
    files = (
        spark.read.format("binaryFile").options(**_reader_options(glob)).load(folder)
    )
    return list_empty_recordings(spark, folder, glob).union(files)


def stream_recordings(
    spark: SparkSession,
    folder: str,
    glob: str = RECORDING_GLOB,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream non-empty matching files as they arrive."""
    # Uploads may keep their original mtime, and by default Spark ignores files over a week older than the newest.
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("maxFileAge", "36500d")
    )
    files = reader.options(
        maxFilesPerTrigger=files_per_batch, **_reader_options(glob)
    ).load(folder)
    return files.withColumnRenamed("modificationTime", "modification_time")
