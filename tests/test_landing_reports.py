"""Compare reports on binary landing files with a reference decoder that reads one value at a time."""

import math

from signalyard.sources.watch_list import read_watch_list
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.naive_landing import valid_uploads, uploads


def test_decode_samples(result, data_dir):
    expected = [
        (
            file.path,
            channel.name,
            seq,
            t,
            *[raw if channel.kind in kinds else None for kinds in ("ui", "f", "SV")],
            valid,
        )
        for file in valid_uploads(data_dir)
        for channel in file.channels.values()
        for seq, (t, raw, valid) in enumerate(channel.samples)
    ]
    assert_rows_equal(result, expected)


def test_read_headers(result, data_dir):
    def parse_car_tag(comment):
        name, closing_bracket, _ = (comment or "").partition("Car: [")[2].partition("]")
        return name if closing_bracket and name else None

    expected = [
        (
            file.path,
            file.start,
            file.comment,
            parse_car_tag(file.comment),
            len(file.clocks),
            sum(map(len, file.clocks)),
        )
        for file in valid_uploads(data_dir)
    ]
    assert_rows_equal(result, expected)


def test_read_channel_catalog(result, data_dir):
    expected = [
        (
            file.path,
            c.name,
            ordinal,
            c.group_id,
            c.kind,
            c.bits,
            c.conv_type,
            c.a,
            c.b,
            len(c.samples),
        )
        for file in valid_uploads(data_dir)
        for ordinal, c in enumerate(file.channels.values())
    ]
    assert_rows_equal(result, expected)


def test_read_value_labels(result, data_dir):
    expected = [
        (file.path, channel.name, *entry)
        for file in valid_uploads(data_dir)
        for channel in file.channels.values()
        for entry in channel.labels.items()
    ]
    assert_rows_equal(result, expected)


def test_undecodable_files(result, data_dir):
    defects_with_cause = [
        (path, defect) for path, defect, cause in collect_rows(result) if cause
    ]
    assert_rows_equal(
        defects_with_cause,
        [(file.path, file.defect) for file in uploads(data_dir) if file.defect],
    )


def test_audit_landed_recordings(spark, result, data_dir):
    watch_list = read_watch_list(spark, data_dir)
    expected = []
    for file in valid_uploads(data_dir):
        vehicle_files = [
            other
            for other in valid_uploads(data_dir)
            if other.fields[0] == file.fields[0]
        ]
        baseline = min(vehicle_files, key=lambda other: (other.start, other.path))
        missing = [name for name in watch_list.names if name not in file.channels]
        counts = len(file.channels), len(watch_list.names) - len(missing), len(missing)
        converted_count = sum(
            channel.converted
            for name, channel in file.channels.items()
            if name in watch_list.allowed
        )
        added = sorted(file.channels.keys() - baseline.channels.keys())
        expected.append(
            (file.path, *counts, missing, converted_count, baseline.path, added)
        )
    assert_rows_equal(result, expected)


def test_stream_watch_list_alerts(spark, result, data_dir):
    def get_alert_reason(channel):
        if channel is None or not channel.samples:
            return "empty" if channel else "missing"
        numbers = [channel.value(raw)[0] for _, raw, valid in channel.samples if valid]
        return (
            None
            if any(number is not None and math.isfinite(number) for number in numbers)
            else "unusable"
        )

    entries = read_watch_list(spark, data_dir).entries
    expected = [
        (file.path, name, reason, file.fields[0], position, allowed)
        for file in valid_uploads(data_dir)
        for position, name, allowed in entries
        if (reason := get_alert_reason(file.channels.get(name)))
    ]
    assert_rows_equal(result, expected)
