"""Check the on-disk output of the write jobs, inspecting files independently of the library's readers."""

import shutil
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from signalyard import part_files
from signalyard.archive import Archive
from signalyard.jobs import archive_load, quarantine, retention, staging
from signalyard.jobs.triage import (
    BadRecordingError,
    get_accepted_recordings,
    triage_files,
)
from signalyard.jobs.vehicle_tables import merge_delivery
from signalyard.operators.inventory import preview
from signalyard.schemas import ARCHIVE_TABLES, TABLE_SCHEMAS
from signalyard.sinks import outputs
from signalyard.sinks.buckets import BucketedTable
from signalyard.sources import decode, staged
from signalyard.sources.staged import StagedFolder, UnfinishedOutput, read_staged
from signalyard.sources.tables import read_table
from signalyard.sources.watch_list import Watched, WatchList
from signalyard.streaming.landing import watch_list_alerts
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.mdf_writer import START_NS, Signal, build_recording
from tests.support.odd_data import (
    DAY_NS,
    make_all_features_recording,
    make_speed_recording,
    make_upload,
)


@pytest.fixture
def landed(spark):
    return lambda *uploads: spark.createDataFrame(
        uploads, TABLE_SCHEMAS["landing_files"]
    ).coalesce(2)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out put")


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(decode, "PART_CELLS", 50)


def list_output_parts(destination: str, name: str) -> list[Path]:
    return sorted(Path(destination).glob(f"**/output_name={name}.parquet/part-*"))


def read_output_table(destination: str, name: str) -> pa.Table:
    return pa.concat_tables(
        pq.ParquetFile(part).read() for part in list_output_parts(destination, name)
    )


def get_part_versions(destination: str) -> dict[Path, tuple]:
    return {
        part: (part.stat().st_ino, part.stat().st_mtime_ns)
        for part in list_output_parts(destination, "*")
    }


def test_each_table_preserves_source_column_order_and_types(landed, out):
    staging.stage(
        landed(
            make_upload("/V_D_1.mf4", make_all_features_recording()),
            make_upload("/V_D_2.mf4", make_speed_recording(1)),
        ),
        out,
    )
    table = read_output_table(out, "V_D_1")
    actual_schema = [
        (field.name.split("__")[0], str(field.type), field.nullable)
        for field in table.schema
    ]
    leading_columns = [
        ("VIN", "string"),
        ("RINGBUFFER", "string"),
        ("FILEINDEX", "string"),
    ]
    leading_columns += [("TIMESTAMP", "timestamp[us, tz=UTC]"), ("t", "double")]
    channels = [
        ("Speed", "double"),
        ("speed", "double"),
        ("Pedal", "double"),
        ("Pedal", "string"),
        ("Pedal", "int32"),
    ]
    channels += [
        ("Cruise", "int32"),
        ("OilTemp", "int64"),
        ("Ticks", "int64"),
        ("Torque", "int32"),
        ("VIN", "string"),
    ]
    channels += [("a.b`c [°C]", "int64"), ("Gear", "int32"), ("Gear", "string")]
    assert actual_schema == [(*column, False) for column in leading_columns] + [
        (*column, True) for column in channels
    ]
    assert len({name.lower() for name in table.column_names}) == table.num_columns
    assert table["t"].to_pylist() == [-0.0000005, 0.0, 0.5, 1.0, 1.0 + 2**-40, 2.0, 7.0]
    assert table["Speed"].to_pylist() == [15.0, 2.5, None, 5.0, None, 10.0, None]
    assert table["Pedal__text"].to_pylist() == [None, None, None, "SNA", None, "", None]
    assert table["Ticks"].drop_null().to_pylist() == [2**53 + 1, 2**63 - 1, 0]
    assert table["OilTemp"].drop_null().to_pylist() == [-45, 2**31 - 41, -(2**31) - 40]
    assert read_output_table(out, "V_D_2").column_names == [
        name for name, _ in leading_columns
    ] + ["Speed"]


def test_allow_list_preserves_full_timeline(landed, out):
    staging.stage(
        landed(make_upload("/V_D_1.mf4", make_all_features_recording())),
        out,
        ["Torque", "torque", "Rpm"],
    )
    assert read_output_table(out, "V_D_1").to_pydict()["Torque"] == [
        None,
        None,
        -2048,
        2047,
        -1,
        None,
        None,
    ]
    assert read_output_table(out, "V_D_1").num_columns == 6


def test_large_recording_is_split_by_time_and_fully_overwritten(
    spark, landed, out, small_parts
):
    # The timestamps restart midway, so samples with the same timestamp are far apart in the file.
    recording = build_recording(
        ([*range(100), *range(100)], [Signal("Rpm", range(200))]),
        ([0.5, 80], [Signal("Gear", [1, 2])]),
    )
    staging.stage(
        landed(
            make_upload("/V_D_1.mf4", recording),
            make_upload("/V_D_2.mf4", make_speed_recording(2)),
        ),
        out,
    )
    assert len(list_output_parts(out, "V_D_1")) == 9
    assert (
        max(pq.read_metadata(part).num_rows for part in list_output_parts(out, "V_D_1"))
        <= 15
    )
    assert read_output_table(out, "V_D_1")["Rpm"].to_pylist() == [
        0,
        None,
        *range(1, 100),
    ]

    unrelated_part = list_output_parts(out, "V_D_2")[0]
    version_before = get_part_versions(out)[unrelated_part]
    staging.stage(
        landed(make_upload("/again/V_D_1.mf4", make_speed_recording(8), day=2)), out
    )
    remaining_df = read_staged(spark, out, merge=True).drop(
        "VIN", "RINGBUFFER", "TIMESTAMP", "output_name"
    )
    assert_rows_equal(remaining_df, [("1", 0.0, 4.0), ("2", 0.0, 1.0)])
    assert get_part_versions(out)[unrelated_part] == version_before


def test_staging_is_idempotent(landed, out):
    files_df = landed(make_upload("/V_D_1.mf4", make_all_features_recording()))
    staging.stage(files_df, out)
    first_run_contents = [
        path.read_bytes() for path in sorted(Path(out).rglob("*")) if path.is_file()
    ]
    staging.stage(files_df, out)
    assert [
        path.read_bytes() for path in sorted(Path(out).rglob("*")) if path.is_file()
    ] == first_run_contents


def test_strict_mode_reports_path_and_cause_and_writes_nothing(landed, out):
    # The second file is deliberately truncated.
    files_df = landed(
        make_upload("/V_D_1.mf4", make_speed_recording(1)),
        make_upload("/in/V_D_2.mf4", make_speed_recording(1)[:-1]),
    )
    with pytest.raises(BadRecordingError, match="/in/V_D_2.mf4: .* cut off"):
        staging.stage(files_df, out, strict=True)
    assert not Path(out).exists()


def test_uint64_overflow_raises_instead_of_wrapping(landed, out):
    files_df = landed(
        make_upload(
            "/V_D_1.mf4",
            build_recording(
                ([0], [Signal("Big", [2**63], bits=64), Signal("Fine", [1])])
            ),
        )
    )
    with pytest.raises(PythonException, match="V_D_1.mf4: channel Big"):
        decode.decode_samples(files_df).collect()
    for job in (staging.stage, staging.export, merge_delivery):
        with pytest.raises(BadRecordingError, match="V_D_1.mf4: channel Big"):
            job(files_df, out)
    assert not Path(out).exists()
    assert staging.stage(files_df, out, ["Fine"]).first().status == "staged"


def test_only_integer_cells_outside_int64_range_overflow(landed, out):
    def make_64bit_recording(*values, kind="i", scale=(4, 0), **options):
        return build_recording(
            (
                [0] * len(values),
                [Signal("Big", values, kind, 64, scale=scale, **options)],
            )
        )

    expected_values = {
        make_64bit_recording(-(2**61)): -(2**63),
        make_64bit_recording(2**61, labels=[(2**61, "SNA")]): None,
        make_64bit_recording(1, 2**61): 4,
        make_64bit_recording(
            2**64 - 1, kind="u", scale=(0.001, 0), labels=[(-1, "negative")]
        ): 2
        ** 64
        * 0.001,
        make_64bit_recording(2**64 - 1, kind="u", scale=(1, -(2**63))): 2**63 - 1,
    }
    uploads = [
        make_upload(f"/V_D_{i}.mf4", content)
        for i, content in enumerate(expected_values)
    ]
    uploads += [
        make_upload("/new/V_D_9.mf4", make_64bit_recording(2**61), day=2),
        make_upload("/old/V_D_9.mf4", make_64bit_recording(1)),
    ]
    report_df = staging.stage(landed(*uploads), out, skip_overflow=True)
    assert [row.status for row in sorted(report_df.collect())] == ["staged"] * len(
        expected_values
    ) + ["overflow", "superseded"]
    assert [
        read_output_table(out, f"V_D_{i}")["Big"][0].as_py()
        for i in range(len(expected_values))
    ] == list(expected_values.values())
    assert not list_output_parts(out, "V_D_9")


def test_newer_upload_with_not_available_sentinel_is_accepted(spark, landed, out):
    signals = [
        Signal("Speed", [8], scale=(0.5, 0)),
        Signal("Fuel", [2**64 - 1], bits=64, scale=(0.001, 0)),
    ]
    files_df = landed(
        make_upload("/old/V_D_1.mf4", make_speed_recording(2)),
        make_upload("/new/V_D_1.mf4", build_recording(([0], signals)), day=2),
    )
    for job in (staging.stage, staging.export, staging.stage_dataset, merge_delivery):
        job(files_df, f"{out}/{job.__name__}", ["Speed", "Fuel"])
        assert_rows_equal(
            read_output_table(f"{out}/{job.__name__}", "V_D_1").select(
                ["Speed", "Fuel"]
            ),
            [(4.0, 2**64 * 0.001)],
        )
    alerts_df = watch_list_alerts(files_df, WatchList((Watched(1, "Fuel", True),)))
    assert_rows_equal(
        alerts_df.select("path", "reason"), [("/old/V_D_1.mf4", "missing")]
    )


def test_reading_partially_overwritten_output_raises(spark, landed, out, small_parts):
    staging.stage(
        landed(make_upload("/1/V_D_1.mf4", make_speed_recording(*[1] * 40))), out
    )
    stale_part = list_output_parts(out, "V_D_1")[1].read_bytes()
    staging.stage(
        landed(make_upload("/2/V_D_1.mf4", make_speed_recording(*[2] * 40), day=2)), out
    )
    list_output_parts(out, "V_D_1")[1].write_bytes(stale_part)
    for read in (StagedFolder.cells, StagedFolder.merged):
        with pytest.raises(UnfinishedOutput, match="V_D_1"):
            read(StagedFolder(spark, out))


def test_preview_reads_only_required_outputs(spark, landed, out):
    staging.stage(
        landed(
            *[
                make_upload(f"/V_D_{i}.mf4", make_speed_recording(2, 4))
                for i in range(3)
            ]
        ),
        out,
    )
    folder = StagedFolder(spark, out)
    wide_df = folder.merged()
    list_output_parts(out, "V_D_2")[0].write_bytes(b"made-up damage")
    assert_rows_equal(
        preview(wide_df, folder.whole_parts, 3).select("FILEINDEX", "Speed"),
        [("0", 1.0), ("0", 2.0), ("1", 1.0)],
    )


def test_field_id_collisions_are_resolved_by_column_name(
    spark, landed, out, monkeypatch
):
    for module in (part_files, staged):
        monkeypatch.setattr(module, "field_id", lambda *args: 7)
    staging.stage(
        landed(
            make_upload(
                "/V_D_1.mf4",
                build_recording(([0], [Signal("A", [1]), Signal("B", [2])])),
            )
        ),
        out,
    )
    assert_rows_equal(StagedFolder(spark, out).merged().select("A", "B"), [(1, 2)])


def test_write_rejects_null_tags(landed, out):
    files_df = landed(make_upload("/short.mf4", make_speed_recording(1)))
    with pytest.raises(PythonException, match="a tag of /short.mf4 is null"):
        staging.write_tables(
            files_df,
            get_accepted_recordings(triage_files(files_df, needs_tags=False)),
            out,
        )


def test_chunk_and_row_group_sizes_do_not_affect_table_contents(
    landed, out, monkeypatch
):
    files_df = landed(make_upload("/V_D_1.mf4", make_all_features_recording()))
    staging.stage(files_df, out)
    expected = read_output_table(out, "V_D_1")
    monkeypatch.setattr(decode, "CHUNK_CELLS", 15)
    monkeypatch.setattr(outputs, "ROW_GROUP_CELLS", 40)
    staging.stage(files_df, out)
    assert pq.read_metadata(list_output_parts(out, "V_D_1")[0]).num_row_groups == 4
    assert read_output_table(out, "V_D_1") == expected


def test_incremental_run_reprocesses_only_incomplete_outputs(landed, out, small_parts):
    def make_batch(day, file_indexes):
        return landed(
            *[
                make_upload(
                    f"/{day}/V_D_{i}.mf4", make_speed_recording(*[day] * 60), day
                )
                for i in file_indexes
            ]
        )

    staging.stage(make_batch(1, [3]), out)
    stale_part = list_output_parts(out, "V_D_3")[2].read_bytes()
    staging.stage(make_batch(2, range(4)), out)
    # Simulate a crash: a truncated part file, a missing one, and a stale one from an older upload.
    list_output_parts(out, "V_D_1")[0].write_bytes(b"PAR1")
    list_output_parts(out, "V_D_2")[1].unlink()
    list_output_parts(out, "V_D_3")[2].write_bytes(stale_part)
    intact_versions = {
        part: version
        for part, version in get_part_versions(out).items()
        if "V_D_0" in str(part)
    }

    rerun_report_df = staging.stage(make_batch(2, range(5)), out, incremental=True)
    assert_rows_equal(
        rerun_report_df.select("path", "status"),
        [(f"/2/V_D_{i}.mf4", "staged") for i in range(1, 5)],
    )
    assert all(
        read_output_table(out, f"V_D_{i}")["Speed"].to_pylist() == [1.0] * 60
        for i in range(5)
    )
    assert intact_versions.items() <= (final_versions := get_part_versions(out)).items()

    late_report_df = staging.stage(
        make_batch(2, range(5)).union(make_batch(1, [0])), out, incremental=True
    )
    assert_rows_equal(
        late_report_df.select("path", "status"), [("/1/V_D_0.mf4", "superseded")]
    )
    assert get_part_versions(out) == final_versions


def test_recording_moved_to_another_month_partition_is_not_duplicated(
    spark, landed, out
):
    staging.stage(
        landed(
            make_upload("/007_D_1.mf4", make_speed_recording(2, 2)),
            make_upload("/007_D_2.mf4", make_speed_recording(4)),
        ),
        out,
        calendar=True,
    )
    staging.stage(
        landed(
            make_upload(
                "/b/007_D_1.mf4",
                make_speed_recording(6, start_ns=START_NS - DAY_NS),
                day=2,
            )
        ),
        out,
        calendar=True,
    )
    staged_df = read_staged(spark, out, merge=True).select(
        "Year", "Month", "vehicle_id", "source_file", "Speed"
    )
    assert_rows_equal(
        staged_df,
        [(2024, 12, "007", "007_D_1.mf4", 3.0), (2025, 1, "007", "007_D_2.mf4", 2.0)],
    )


def test_export_omits_tags_and_is_overwritten_on_rerun(landed, out):
    staging.export(
        landed(make_upload("/short name.mf4", make_all_features_recording())), out
    )
    exported = read_output_table(out, "short name")
    assert exported.column_names[:2] == ["t", "Speed"]
    assert exported["VIN"].to_pylist() == [None, None, "", None]
    staging.export(landed(make_upload("/short name.mf4", make_speed_recording(2))), out)
    assert read_output_table(out, "short name").to_pydict() == {
        "t": [0.0],
        "Speed": [1.0],
    }


def test_dataset_rerun_overwrites_only_redelivered_recordings_even_if_empty(
    landed, out
):
    first_batch_df = landed(
        *[
            make_upload(f"/V_D_{name}.mf4", make_speed_recording(2, 2))
            for name in ("1", "2", "#3")
        ]
    )
    second_batch_df = landed(
        make_upload("/V_D_1.mf4", make_speed_recording(8)),
        make_upload("/V_D_#3.mf4", build_recording()),
    )
    staging.stage_dataset(first_batch_df, out, ["Speed"])
    wide_df = staging.stage_dataset(second_batch_df, out, ["Speed"])
    assert_rows_equal(
        wide_df.select("FILEINDEX", "t", "Speed"),
        [("1", 0.0, 4.0), ("2", 0.0, 1.0), ("2", 1.0, 1.0)],
    )


def test_schema_merge_widens_types_and_is_case_sensitive(spark, landed, out):
    narrow_signals = [
        Signal("A", [1]),
        Signal("B", [2**53 + 1], bits=64),
        Signal("C", [3]),
    ]
    wide_signals = [
        Signal("A", [5], scale=(0.5, 0)),
        Signal("B", [b"x"], "S", 8),
        Signal("C", [2**40], bits=64),
    ]
    signals_per_file = [
        [*narrow_signals, Signal("Yaw", [4])],
        [*wide_signals, Signal("YAW", [6])],
    ]
    staging.stage(
        landed(
            *[
                make_upload(f"/V_D_{i}.mf4", build_recording(([0], signals)))
                for i, signals in enumerate(signals_per_file)
            ]
        ),
        out,
    )
    merged_df = StagedFolder(spark, out).merged()
    channels_df = merged_df.select(merged_df.columns[6:])
    assert [dtype for _, dtype in channels_df.dtypes] == [
        "double",
        "string",
        "bigint",
        "int",
        "int",
    ]
    assert_rows_equal(
        channels_df, [(1.0, str(2**53 + 1), 3, None, 4), (2.5, "x", 2**40, 6, None)]
    )


def test_vehicle_table_is_readable_by_spark_after_schema_evolution(spark, landed, out):
    def make_signal_upload(path, day, *signals):
        return make_upload(path, build_recording(([0], signals)), day)

    merge_delivery(
        landed(
            *[
                make_signal_upload(f"/{name}.mf4", 1, Signal("Oil", [7]))
                for name in ("A_D_1", "A_D_2", "B_D_1")
            ]
        ),
        out,
    )
    other_vehicle_versions = get_part_versions(f"{out}/vehicle=B")
    second_batch_df = landed(
        make_signal_upload(
            "/A_D_2.mf4", 2, Signal("Oil", [5], scale=(0.5, 0)), Signal("New", [1])
        )
    )
    merge_delivery(second_batch_df, out)
    merge_delivery(
        landed(
            make_signal_upload("/A_D_3.mf4", 3, Signal("oil", [3]), Signal("Oil", [9]))
        ),
        out,
    )

    vehicle_df = read_staged(spark, f"{out}/vehicle=A", merge=True).select(
        "FILEINDEX", "Oil", "New"
    )
    assert vehicle_df.dtypes[1:] == [("Oil", "double"), ("New", "int")]
    assert_rows_equal(vehicle_df, [("1", 7.0, None), ("2", 2.5, 1), ("3", 9.0, None)])
    assert get_part_versions(f"{out}/vehicle=B") == other_vehicle_versions
    versions_before_replay = get_part_versions(out)
    merge_delivery(second_batch_df, out)
    assert get_part_versions(out) == versions_before_replay


def test_reloading_path_replaces_its_rows_in_all_tables(spark, landed, out):
    def collect_files_per_table():
        return [
            sorted(collect_rows(read_table(spark, out, table).select("file")))
            for table in ARCHIVE_TABLES
        ]

    archive_load.load_files(
        landed(
            make_upload("/a/1.mf4", make_all_features_recording()),
            make_upload("/b/2.mf4", make_speed_recording(1, 2)),
        ),
        out,
    )
    # The second file is deliberately truncated.
    reload_df = landed(
        make_upload("/a/1.mf4", build_recording()),
        make_upload("/b/2.mf4", make_speed_recording(1)[:-1]),
        make_upload("/b/3.mf4", make_speed_recording(3)),
    )
    first = [("/a/1.mf4",)]
    second = [("/b/2.mf4",)]
    third = [("/b/3.mf4",)]
    for _ in range(2):
        archive_load.load_files(reload_df, out)
        assert collect_files_per_table() == [
            first + second + third,
            second + third,
            [],
            2 * second + third,
        ]
    assert_rows_equal(
        Archive(spark, out).readings().select("reading"), [(0.5,), (1.0,), (1.5,)]
    )


def test_loading_new_path_is_append_only(landed, out):
    archive_load.load_files(
        landed(make_upload("/a/1.mf4", make_speed_recording(1))), out
    )
    parts_before = set(Path(out).rglob("part-*"))
    archive_load.load_files(
        landed(make_upload("/a/2.mf4", make_speed_recording(2))), out
    )
    assert parts_before < set(Path(out).rglob("part-*"))


def test_reloading_one_file_rewrites_only_one_samples_part(landed, out):
    archive_load.load_files(
        landed(
            *[make_upload(f"/a/{i}.mf4", make_speed_recording(1)) for i in range(12)]
        ),
        out,
    )
    parts_before = set(Path(out).glob("samples.*/*/part-*"))
    archive_load.load_files(
        landed(make_upload("/a/0.mf4", make_speed_recording(2))), out
    )
    assert (
        len(parts_before - set(Path(out).glob("samples.*/*/part-*")))
        == 1
        < len(parts_before)
    )


def test_expiry_can_be_retried_after_crash_during_write(
    spark, landed, out, monkeypatch
):
    # The first recording's start time is after the cutoff; only its samples show that it ended before the cutoff.
    monkeypatch.setattr(archive_load, "BUCKETS_PER_FOLDER", 1)
    expired_recording = build_recording(([-9e5], [Signal("Speed", [1])]))
    archive_load.load_files(
        landed(
            make_upload("/a/old.mf4", expired_recording),
            make_upload("/a/new.mf4", make_speed_recording(1)),
        ),
        f"{out}/live",
    )
    expire_args = (
        spark,
        f"{out}/live",
        f"{out}/cold",
        datetime(2025, 1, 1, tzinfo=UTC),
    )
    original_write = BucketedTable.write

    def crash_on_recordings_write(table, rows, mode="overwrite"):
        if table.path.endswith("live/recordings.parquet"):
            shutil.rmtree(next(Path(table.path).glob("bucket=*")))
            raise RuntimeError("made-up crash")
        original_write(table, rows, mode)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="made-up"):
        patch.setattr(BucketedTable, "write", crash_on_recordings_write)
        retention.expire_recordings(*expire_args)
    retention.expire_recordings(*expire_args)
    for tier, file in (("live", "/a/new.mf4"), ("cold", "/a/old.mf4")):
        for table in ("recordings", "channels", "samples"):
            assert_rows_equal(
                read_table(spark, f"{out}/{tier}", table).select("file"), [(file,)]
            )
