"""End-to-end CLI tests against a landing folder on disk."""

import os

import pytest
from pyspark.sql import functions as F

from signalyard import cli
from signalyard.functions.names import base_name
from signalyard.sources.landing import list_recordings, scan_recordings
from signalyard.sources.staged import StagedFolder
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.odd_data import make_speed_recording

# The corrupt uploads are synthetic test data.
UPLOADS = {
    "V1_Data1_F001_2025-01-01 10:00:00.mf4": make_speed_recording(2),
    "day 1/deep/V1_Data1_F002 #2 50%.mf4": make_speed_recording(4),
    "day 1/V1_Data1_F003.mf4": b"",
    "day 2/V1_Data1_F004.mf4": b"not a recording",
    "day 2/V1_Data1_F005.MF4": make_speed_recording(6),
}


@pytest.fixture
def source(spark, tmp_path, monkeypatch) -> str:
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    for name, content in UPLOADS.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(tmp_path / "landing")


def read_staged_speeds(spark, destination) -> list[float]:
    return sorted(
        row.value_number
        for row in StagedFolder(spark, str(destination)).cells().collect()
    )


def test_list_and_scan_match_and_include_empty_files(spark, source):
    listing_df = list_recordings(spark, source)
    assert (
        assert_rows_equal(
            scan_recordings(spark, source).drop("content"), collect_rows(listing_df)
        )
        == 4
    )
    assert list_recordings(spark, source, "*.dat").isEmpty()
    assert scan_recordings(spark, source, "*.dat").isEmpty()


@pytest.mark.parametrize(
    "options", [["stage", "--errors"], ["watch"]], ids=lambda options: options[0]
)
def test_staging_logs_corrupt_files_to_error_table(spark, source, tmp_path, options):
    command, *flags = options
    progress_args = [str(tmp_path / "progress")] if command == "watch" else []
    assert (
        cli.main(
            [
                command,
                source,
                str(tmp_path / "out"),
                *flags,
                str(tmp_path / "errors"),
                *progress_args,
            ]
        )
        == 0
    )
    assert read_staged_speeds(spark, tmp_path / "out") == [1.0, 2.0]
    errors_df = spark.read.parquet(str(tmp_path / "errors")).select(
        base_name(F.col("path")), "status"
    )
    assert_rows_equal(
        errors_df,
        [("V1_Data1_F003.mf4", "empty"), ("V1_Data1_F004.mf4", "bad_signature")],
    )


def test_watch_ingests_late_file_with_old_mtime(spark, source, tmp_path):
    watch_args = [
        "watch",
        source,
        *[str(tmp_path / name) for name in ("out", "errors", "progress")],
    ]
    assert cli.main(watch_args) == 0
    late_file = tmp_path / "landing" / "V1_Data1_F009.mf4"
    late_file.write_bytes(make_speed_recording(8))
    os.utime(late_file, (946_684_800, 946_684_800))
    assert cli.main(watch_args) == 0
    assert read_staged_speeds(spark, tmp_path / "out") == [1.0, 2.0, 4.0]


def test_missing_source_fails_and_reports_path(source, tmp_path, capsys):
    assert cli.main(["stage", f"{source}-typo", str(tmp_path / "out")]) == 1
    assert "landing-typo" in capsys.readouterr().err


def test_strict_mode_fails_and_reports_corrupt_file(source, tmp_path, capsys):
    assert cli.main(["stage", source, str(tmp_path / "out"), "--strict"]) == 1
    assert "V1_Data1_F003.mf4: the file has no bytes" in capsys.readouterr().err


@pytest.mark.parametrize("command", ["export", "merge"])
def test_export_and_merge_outputs_can_be_previewed(
    spark, source, tmp_path, capsys, command
):
    assert (
        cli.main([command, source, str(tmp_path / "out"), "--channels", "Speed"]) == 0
    )
    assert read_staged_speeds(spark, tmp_path / "out") == [1.0, 2.0]
    assert cli.main(["preview", str(tmp_path / "out")]) == 0
    assert "Speed" in capsys.readouterr().out


def test_report_runs_on_loaded_recordings(spark, source, tmp_path):
    archive_dir = str(tmp_path / "archive")
    output_dir = str(tmp_path / "result")
    assert cli.main(["load", source, archive_dir]) == 0
    assert (
        cli.main(["report", "align_channels", archive_dir, "--output", output_dir]) == 0
    )
    assert_rows_equal(
        spark.read.parquet(output_dir).select("VIN", "Speed"),
        [("V1", 1.0), ("V1", 2.0)],
    )
