"""Load binary recordings into the long-format archive."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.functions.names import folder_name
from signalyard.schemas import ARCHIVE_TABLES, TABLE_SCHEMAS
from signalyard.sinks.buckets import BucketedTable
from signalyard.sources import decode
from signalyard.sources.decoders import Decoder, read_mdf
from signalyard.sources.tables import read_table, table_path
from signalyard.workspace import materialize

FOLDER_BUCKETS = 2048
BUCKETS_PER_FOLDER = 32


def open_archive_table(
    spark: SparkSession, archive_dir: str, table: str
) -> BucketedTable:
    """Open one table of a writable archive.

    Files in the same directory hash to a small range of buckets. A batch typically comes from a few landing
    directories, so it scans only a small part of the archive, and replacing a file rewrites even less.
    """
    folder_bucket = F.pmod(
        F.xxhash64(folder_name(F.col("file"))), F.lit(FOLDER_BUCKETS)
    )
    bucket = folder_bucket * BUCKETS_PER_FOLDER + F.pmod(
        F.xxhash64("file"), F.lit(BUCKETS_PER_FOLDER)
    )
    return BucketedTable(
        spark, table_path(archive_dir, table), TABLE_SCHEMAS[table], bucket
    )


def run_per_table_in_parallel(
    spark: SparkSession,
    action: Callable[[str], None],
    tables: Sequence[str] = ARCHIVE_TABLES,
) -> None:
    """Run ``action`` on each table concurrently, since only ``samples`` is large enough to saturate a cluster."""
    with ThreadPoolExecutor(len(ARCHIVE_TABLES)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), table)
            for table in tables
        ]
    for future in futures:
        future.result()


def copy_archive(spark: SparkSession, data_dir: str, archive_dir: str) -> None:
    """Initialize a writable archive from the tables in ``data_dir``, leaving the source unchanged."""

    def copy_table(table_name: str) -> None:
        open_archive_table(spark, archive_dir, table_name).write(
            read_table(spark, data_dir, table_name)
        )

    run_per_table_in_parallel(spark, copy_table)


def load_files(
    files: DataFrame, archive_dir: str, decoder: Decoder = read_mdf
) -> DataFrame:
    """Upsert the valid recordings in ``files`` by path, and return the loaded paths as a ``file`` column.

    All rows for a loaded path are replaced in all four tables, so the load is idempotent.
    """
    spark = files.sparkSession
    files = files.select("path", "content")
    catalog = materialize(
        decode.filter_valid_files(decode.inspect_files(files, decoder))
    )
    loaded_files = catalog.select(F.col("path").alias("file"))
    updates_by_table = {
        "recordings": catalog,
        "channels": decode.explode_catalog_channels(catalog),
        "value_labels": decode.explode_catalog_labels(catalog),
        "samples": decode.explode_chunk_samples(
            decode.explode_chunk_channels(
                materialize(decode.decode_chunks(files, None, decoder))
            )
        ),
    }

    def upsert_table(table_name: str) -> None:
        open_archive_table(spark, archive_dir, table_name).reload(
            loaded_files, updates_by_table[table_name].withColumnRenamed("path", "file")
        )

    run_per_table_in_parallel(spark, upsert_table)
    return loaded_files
