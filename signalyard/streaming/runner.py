"""Helpers for starting streaming jobs and backfilling them from stored tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signalyard.sources.tables import read_table
from signalyard.storage import RAW_LOCAL_FS_OPTIONS
from signalyard.workspace import new_scratch_path

MAX_FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval of a streaming job.

    With an interval such as ``"1 minute"`` the job runs until stopped; without one it processes all
    available data and terminates.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode("update").option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).foreachBatch(process_batch).start()


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[[DataFrame, Schedule], StreamingQuery],
    n_batches: int = 3,
) -> None:
    """Backfill a streaming job from an entire stored table, in several batches.

    Rows are split into batches by hash, regardless of the table's file layout, and copied unchanged to
    an input directory. After each batch is written, the job restarts from its checkpoint and runs until
    it has caught up, as it would under a scheduler.
    To process a live table without copying it, pass the job a stream of that table instead.
    """
    source_df = read_table(spark, data_dir, table)
    scratch_dir = new_scratch_path(spark, f"replay-{table}")
    reader = spark.readStream.schema(source_df.schema).option(
        "maxFilesPerTrigger", MAX_FILES_PER_BATCH
    )
    schedule = Schedule(f"{scratch_dir}/checkpoint")
    assigned_batch = F.pmod(F.xxhash64(*source_df.columns[:3]), F.lit(n_batches))
    for batch_index in range(n_batches):
        source_df.filter(assigned_batch == batch_index).write.options(
            **RAW_LOCAL_FS_OPTIONS
        ).parquet(f"{scratch_dir}/inbox", mode="append")
        job(reader.parquet(f"{scratch_dir}/inbox"), schedule).awaitTermination()
