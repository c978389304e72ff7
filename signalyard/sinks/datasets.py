"""Single-schema datasets, written with Spark's built-in Parquet writer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from signalyard.functions.times import utc_date
from signalyard.schemas import OUTPUT_KEY
from signalyard.storage import RAW_LOCAL_FS_OPTIONS


def dynamic_overwrite_writer(rows: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return a writer that, in overwrite mode, replaces only the partitions present in ``rows``."""
    return rows.write.options(
        partitionOverwriteMode="dynamic", **RAW_LOCAL_FS_OPTIONS
    ).partitionBy(*partition_cols)


def calendar_columns(start_time: Column) -> dict[str, Column]:
    """Return the UTC ``Year`` and ``Month`` of a header start time, for use with ``withColumns``."""
    start_date = utc_date(F.unix_micros(start_time))
    return {"Year": F.year(start_date), "Month": F.month(start_date)}


def write_recordings(
    wide_df: DataFrame, destination: str, by: Sequence[str] = ()
) -> None:
    """Write recordings partitioned by the columns in ``by``, then by ``output_name``.

    Rows are not shuffled, and each file is sorted by time. A rerun overwrites only the recordings
    present in its input.
    """
    partition_cols = [*by, OUTPUT_KEY]
    dynamic_overwrite_writer(
        wide_df.sortWithinPartitions(*partition_cols, "t"), *partition_cols
    ).parquet(destination, mode="overwrite")


def write_partitioned(wide_df: DataFrame, destination: str) -> None:
    """Write tagged recordings partitioned by ``Year`` and ``Month``; no recording is split across months.

    Rows are range-partitioned, so a long recording spans several files with consecutive time ranges.
    """
    calendar_cols = calendar_columns(F.col("TIMESTAMP"))
    write_recordings(
        wide_df.repartitionByRange(OUTPUT_KEY, "t").withColumns(calendar_cols),
        destination,
        by=list(calendar_cols),
    )


def append_batch(rows: DataFrame, table: str, batch_id: int | str) -> None:
    """Append rows to a log table by overwriting their ``batch`` partition, so that retries are idempotent."""
    dynamic_overwrite_writer(
        rows.hint("rebalance").withColumn("batch", F.lit(batch_id)), "batch"
    ).parquet(table, mode="overwrite")
