"""Quarantine files that were not staged in an error table, and retry them.

The error table is an append-only log. The latest entry for a file determines its status.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.jobs.staging import stage
from signalyard.jobs.triage import STAGED, is_unreadable_status
from signalyard.sinks.datasets import append_batch
from signalyard.sources.decoders import Decoder
from signalyard.sources.staged import read_or_empty
from signalyard.workspace import materialize

ERROR_TABLE_SCHEMA = "path string, output_name string, status string, cause string"


def _append_to_error_table(
    entries: DataFrame, error_table: str, batch_id: int | str | None = None
) -> None:
    batch_label = f"run-{uuid.uuid4().hex}" if batch_id is None else batch_id
    append_batch(entries.withColumn("logged_at", F.now()), error_table, batch_label)


def quarantine_failed_files(
    staging_report: DataFrame, error_table: str, batch_id: int | str | None = None
) -> None:
    """Append the files that were not staged, with their failure causes, to the error table."""
    _append_to_error_table(
        staging_report.filter(F.col("status") != STAGED), error_table, batch_id
    )


def read_quarantined_files(spark: SparkSession, error_table: str) -> DataFrame:
    """Return ``path, output_name, status, cause`` for quarantined files not yet recovered by a retry."""
    entries = read_or_empty(
        spark, error_table, f"{ERROR_TABLE_SCHEMA}, logged_at timestamp"
    )
    latest_entries = entries.groupBy("path").agg(
        F.max_by(F.struct("output_name", "status", "cause"), "logged_at").alias("last")
    )
    return latest_entries.select("path", "last.*").filter(F.col("status") != STAGED)


def retry_unreadable(
    files: DataFrame,
    destination: str,
    error_table: str,
    decoder: Decoder,
    channels: Sequence[str] | None = None,
    calendar: bool = False,
) -> DataFrame:
    """Retry staging files quarantined as unreadable with another ``decoder``, and return a per-file report.

    A recovered file overwrites the output with the same name unless that output came from a later upload;
    other outputs are unchanged. A file that is still unreadable keeps its original failure cause.
    """
    unreadable_files = materialize(
        read_quarantined_files(files.sparkSession, error_table).filter(
            is_unreadable_status(F.col("status"))
        )
    )
    options = {"skip_overflow": True, "incremental": True, "calendar": calendar}
    report = stage(
        files, destination, channels, only=unreadable_files, decoder=decoder, **options
    )
    _append_to_error_table(
        report.filter(~is_unreadable_status(F.col("status"))), error_table
    )
    return report
