"""Test streaming jobs with a controlled arrival order and a simulated crash after each batch's writes."""

import shutil
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from signalyard.archive import Archive
from signalyard.jobs.archive_load import copy_archive
from signalyard.jobs.quarantine import ERROR_TABLE_SCHEMA
from signalyard.schemas import TABLE_SCHEMAS
from signalyard.sinks.buckets import BucketedTable
from signalyard.sources.staged import StagedFolder, read_or_empty
from signalyard.sources.watch_list import Watched, WatchList
from signalyard.statements import load_statements
from signalyard.streaming import (
    backfills,
    landing,
    latest_values,
    minutes,
    registry,
    sessions,
)
from signalyard.streaming.runner import Schedule, replay
from tests.support.compare import assert_matches_statement, assert_rows_equal
from tests.support.odd_data import make_speed_recording, make_upload, write_tables

FIRST = "/a/V1_Data1_F001.mf4"
SECOND = "/a/V1_Data1_F002.mf4"
OTHER = "/a/V2_Data1_F001.mf4"
MICROS_PER_MINUTE = 60 * 10**6


@dataclass(frozen=True)
class CrashingSchedule(Schedule):
    """Fail the stream after a batch is applied but before it is committed to the checkpoint."""

    def start(self, stream, apply_batch):
        def apply_and_crash(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise RuntimeError("made-up crash")

        return super().start(stream, apply_and_crash)


@pytest.fixture
def deliver(spark, tmp_path):
    def run_with_crash_and_restart(job, table_name, *rows):
        input_dir = str(tmp_path / "inbox")
        checkpoint_dir = str(tmp_path / "checkpoint")
        spark.createDataFrame(rows, TABLE_SCHEMAS[table_name]).coalesce(
            1
        ).write.parquet(input_dir, mode="append")
        stream = spark.readStream.schema(TABLE_SCHEMAS[table_name]).parquet(input_dir)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            job(stream, CrashingSchedule(checkpoint_dir)).awaitTermination()
        job(stream, Schedule(checkpoint_dir)).awaitTermination()

    return run_with_crash_and_restart


@pytest.fixture
def archive(spark, tmp_path):
    start_times = {FIRST: 0, SECOND: 60, OTHER: 0}
    recordings = [
        (file, datetime.fromtimestamp(start, UTC), None)
        for file, start in start_times.items()
    ]
    channels = [
        (file, "Speed", 0, 0, "u", 16, None, None, None) for file in start_times
    ]
    return Archive(
        spark, write_tables(tmp_path, recordings=recordings, channels=channels)
    )


def sample(file, seq, t, value, is_valid=True):
    return file, "Speed", seq, float(t), value, None, None, is_valid


def test_stale_or_invalid_uploads_do_not_overwrite_staged_data(
    spark, tmp_path, deliver
):
    staged_path = str(tmp_path / "staged")
    errors_path = str(tmp_path / "errors")
    job = partial(
        landing.stage_continuously, destination=staged_path, error_table=errors_path
    )
    deliver(
        job,
        "landing_files",
        make_upload("/2/V_D_1.mf4", make_speed_recording(4), 2),
        make_upload("/2/V_D_2.mf4", make_speed_recording(2, 2), 2),
    )
    late_uploads = (
        make_upload("/1/V_D_1.mf4", make_speed_recording(9, 9)),
        make_upload("/3/V_D_1.mf4", b"", 3),
        make_upload("/3/V_D_2.mf4", make_speed_recording(6), 3),
    )
    deliver(job, "landing_files", *late_uploads)
    assert_rows_equal(
        StagedFolder(spark, staged_path).cells().select("FILEINDEX", "value_number"),
        [("1", 2.0), ("2", 3.0)],
    )
    quarantined_df = read_or_empty(spark, errors_path, ERROR_TABLE_SCHEMA).select(
        "path", "status"
    )
    assert_rows_equal(
        quarantined_df, [("/1/V_D_1.mf4", "superseded"), ("/3/V_D_1.mf4", "empty")]
    )


def test_alerts_are_not_duplicated(spark, tmp_path, deliver):
    alerts_path = str(tmp_path / "alerts")
    watch_list = WatchList((Watched(1, "Speed", True), Watched(2, "Rpm", False)))
    job = partial(landing.raise_alerts, watch_list=watch_list, alert_table=alerts_path)
    deliver(job, "landing_files", make_upload("/a.mf4", make_speed_recording(1)))
    deliver(job, "landing_files", make_upload("/b.mf4", make_speed_recording()))
    alerts_df = read_or_empty(spark, alerts_path, landing.ALERT_SCHEMA).select(
        "path", "channel", "reason"
    )
    assert_rows_equal(
        alerts_df,
        [
            ("/a.mf4", "Rpm", "missing"),
            ("/b.mf4", "Rpm", "missing"),
            ("/b.mf4", "Speed", "empty"),
        ],
    )


def test_registry_counts_each_recording_once(spark, tmp_path, deliver, archive):
    table = registry.registry_table(spark, str(tmp_path / "registry"))
    job = partial(
        registry.maintain_registry, recordings=archive.recordings, table=table
    )
    deliver(job, "channels", (SECOND, "Speed", 0, 0, "V", 8, None, None, None))
    deliver(
        job,
        "channels",
        *[
            (file, "Speed", 0, 0, "u", 8, None, None, None)
            for file in (FIRST, "/V1_unknown.mf4")
        ],
    )
    assert_rows_equal(
        table.read(), [("V1", "Speed", 2, 0, MICROS_PER_MINUTE, SECOND, None)]
    )


def test_latest_value_breaks_timestamp_ties_by_lowest_valid_seq(
    spark, tmp_path, deliver, archive
):
    table = latest_values.latest_values_table(spark, str(tmp_path / "latest"))
    job = partial(
        latest_values.maintain_latest_values,
        archive=archive,
        channels=["Speed"],
        table=table,
    )
    deliver(job, "samples", sample(SECOND, 5, 0, 50))
    deliver(
        job,
        "samples",
        sample(FIRST, 1, 59, 10),
        sample(SECOND, 4, 0, 40),
        sample(SECOND, 3, 0, 30, False),
    )
    assert_rows_equal(
        table.read(), [("V1", "Speed", MICROS_PER_MINUTE, 40.0, SECOND, 0.0, 4)]
    )


def test_superseded_max_is_removed_from_minute_aggregate(
    spark, tmp_path, deliver, archive
):
    table = minutes.minutes_table(spark, str(tmp_path / "minutes"))
    job = partial(
        minutes.maintain_minutes, archive=archive, channels=["Speed"], table=table
    )
    deliver(
        job,
        "samples",
        sample(FIRST, 5, 1, 99),
        sample(FIRST, 6, 2, 10),
        sample(SECOND, 0, 0, 7),
    )
    deliver(job, "samples", sample(FIRST, 4, 1, 20), sample(FIRST, 6, 2, 10))
    assert_rows_equal(
        table.read(),
        [
            ("V1", "Speed", 0, 2, 10.0, 20.0, 15.0),
            ("V1", "Speed", MICROS_PER_MINUTE, 1, 7.0, 7.0, 7.0),
        ],
    )


def test_checkpoints_minute_aggregates_but_not_raw_samples(
    spark, tmp_path, deliver, archive, monkeypatch
):
    original_materialize = minutes.materialize
    checkpointed_dfs = []

    def spy_materialize(df):
        checkpointed_dfs.append(original_materialize(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(minutes, "materialize", spy_materialize)
    table = minutes.minutes_table(spark, str(tmp_path / "minutes"))
    job = partial(
        minutes.maintain_minutes, archive=archive, channels=["Speed"], table=table
    )
    deliver(job, "samples", *[sample(FIRST, seq, seq % 5, seq) for seq in range(10)])
    assert_rows_equal(table.read(), [("V1", "Speed", 0, 5, 0.0, 4.0, 2.0)])
    assert {df.count() for df in checkpointed_dfs} == {1}


def test_late_sample_merges_two_sessions(spark, tmp_path, deliver, archive):
    table = sessions.sessions_table(spark, str(tmp_path / "sessions"))
    job = partial(
        sessions.maintain_sessions, recordings=archive.recordings, table=table
    )
    deliver(
        job,
        "samples",
        sample(FIRST, 0, 0, 1),
        sample(SECOND, 0, 0, 1),
        sample(SECOND, 1, 60, 1),
    )
    assert table.read().count() == 3
    deliver(job, "samples", sample(FIRST, 1, 0.000001, 1, False))
    assert_rows_equal(
        table.read(),
        [
            ("V1", 0, MICROS_PER_MINUTE, FIRST, SECOND),
            ("V1", 2 * MICROS_PER_MINUTE, 2 * MICROS_PER_MINUTE, SECOND, SECOND),
        ],
    )


def test_session_extended_into_next_bucket_is_removed_from_previous_bucket(
    spark, tmp_path, deliver, archive
):
    table = sessions.sessions_table(spark, str(tmp_path / "sessions"))
    job = partial(
        sessions.maintain_sessions, recordings=archive.recordings, table=table
    )
    deliver(job, "samples", sample(FIRST, 0, -1, 1))
    deliver(job, "samples", sample(FIRST, 1, 1, 1))
    assert_rows_equal(table.read(), [("V1", -(10**6), 10**6, FIRST, FIRST)])


def make_table_and_job(name: str, archive: Archive, path: str) -> tuple:
    """Return the named table derived from samples and the streaming job that maintains it."""
    if name == "sessions":
        table = sessions.sessions_table(archive.spark, path)
        return table, partial(
            sessions.maintain_sessions, recordings=archive.recordings, table=table
        )
    make_table, maintain_table = {
        "minutes": (minutes.minutes_table, minutes.maintain_minutes),
        "latest": (
            partial(latest_values.latest_values_table, buckets=1),
            latest_values.maintain_latest_values,
        ),
    }[name]
    table = make_table(archive.spark, path)
    return table, partial(
        maintain_table, archive=archive, channels=["Speed"], table=table
    )


@pytest.mark.parametrize("name", ["minutes", "sessions"])
def test_late_samples_for_one_vehicle_do_not_rewrite_other_buckets(
    tmp_path, deliver, archive, name
):
    table, job = make_table_and_job(name, archive, str(tmp_path / "table"))
    deliver(job, "samples", sample(OTHER, 0, 0, 1), sample(FIRST, 0, 10**7, 1))
    files_before = set(tmp_path.glob("table/bucket=*/part-*"))
    deliver(job, "samples", sample(FIRST, 1, 0, 1), sample(FIRST, 2, -(10**9), 1))
    assert (
        files_before < set(tmp_path.glob("table/bucket=*/part-*"))
        and table.read().count() == 4
    )


@pytest.mark.parametrize("name, n_rows", [("latest", 2), ("sessions", 3)])
def test_recovers_bucket_lost_during_write(
    spark, tmp_path, deliver, archive, monkeypatch, name, n_rows
):
    table, job = make_table_and_job(name, archive, str(tmp_path / "table"))
    deliver(job, "samples", sample(FIRST, 0, 0, 1), sample(OTHER, 0, 0, 1))

    def delete_buckets_and_crash(table, df):
        monkeypatch.undo()
        for bucket in table.buckets_of(df):
            shutil.rmtree(Path(table.path, f"bucket={bucket}"))
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(BucketedTable, "write", delete_buckets_and_crash)
    deliver(job, "samples", sample(FIRST, 1, 500, 2))
    assert table.read().count() == n_rows


def test_replay_is_consistent_for_single_file_and_multi_file_tables(
    spark, odd_dir, tmp_path
):
    copy_archive(spark, odd_dir, str(tmp_path))
    batch_sizes = []

    def record_batch_sizes(stream, schedule):
        return schedule.start(
            stream, lambda batch_df, _: batch_sizes.append(batch_df.count())
        )

    for data_dir in (odd_dir, str(tmp_path)):
        replay(spark, data_dir, "samples", record_batch_sizes)
    assert batch_sizes[:3] == batch_sizes[3:] and all(batch_sizes)
    result_df = backfills.stream_logging_sessions(spark, str(tmp_path))
    assert_matches_statement(
        result_df, load_statements()["stream_logging_sessions"], odd_dir
    )
