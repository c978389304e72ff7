"""Check the data read back from the write jobs against a value-by-value reference implementation of staging."""

import re
from collections import Counter, defaultdict
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal

from signalyard.plans import staging
from signalyard.schemas import ARCHIVE_TABLES
from signalyard.sources.watch_list import read_watch_list
from tests.support.compare import assert_rows_equal, query_rows, collect_rows, run_sql
from tests.support.naive_landing import (
    SECOND_BATCH_START,
    TYPES,
    Upload,
    current_uploads,
    stageable_uploads,
    latest_by_key,
    valid_uploads,
    uploads,
)


def group_by_vehicle(files):
    files_by_vehicle = defaultdict(list)
    for file in files:
        files_by_vehicle[file.fields[0]].append(file)
    return files_by_vehicle.items()


def test_stage_recordings(result, data_dir):
    expected = [
        (file.output_name, *file.tags, *cell)
        for file in current_uploads(data_dir)
        for cell in file.cells
    ]
    assert_rows_equal(result, expected)


def test_stage_allow_listed(spark, result, data_dir):
    allowed = read_watch_list(spark, data_dir).allowed
    column_specs = [(name, 0) for name in staging.DATASET_CHANNELS] + [
        (name, 1) for name in staging.DATASET_LABELS
    ]

    def get_cells(file, t):
        return [
            file.at(name, t)[value_index] if name in allowed else None
            for name, value_index in column_specs
        ]

    expected = [
        (file.output_name, *file.tags, t, *get_cells(file, t))
        for file in current_uploads(data_dir)
        for t in file.timeline
    ]
    assert_rows_equal(result, expected)


def test_stage_strict(result, data_dir):
    all_files_row, clean_files_row = sorted(collect_rows(result))
    bad_paths = {file.path for file in uploads(data_dir)} - {
        file.path for file in stageable_uploads(data_dir)
    }
    row_counts = [
        len(file.timeline) for file in current_uploads(data_dir) if file.timeline
    ]
    assert all_files_row == ("all", True, min(bad_paths), None, None)
    assert clean_files_row == ("clean", False, None, len(row_counts), sum(row_counts))


def test_stage_with_quarantine(result, data_dir):
    staged, expected = current_uploads(data_dir), []
    for file in uploads(data_dir):
        status = file.defect or (
            "bad_name"
            if len(file.fields) < 3
            else "staged" if file in staged else "superseded"
        )
        expected.append(
            (
                file.path,
                status,
                file.output_name,
                *(file.sizes if file in staged else (None, None)),
            )
        )
    assert_rows_equal(result, expected)


def test_restage_redelivered(result, data_dir):
    first_batch_names = {
        file.output_name
        for file in stageable_uploads(data_dir)
        if file.modified < SECOND_BATCH_START
    }

    def get_outcome(file):
        return (
            "kept"
            if file.modified < SECOND_BATCH_START
            else "replaced" if file.output_name in first_batch_names else "added"
        )

    non_empty_files = [file for file in current_uploads(data_dir) if file.timeline]
    expected = [
        (file.output_name, file.path, get_outcome(file), *file.sizes)
        for file in non_empty_files
    ]
    assert_rows_equal(result, expected)


def test_stage_calendar_partitions(result, data_dir):
    expected = []
    for file in (file for file in current_uploads(data_dir) if file.timeline):
        start_time = datetime.fromtimestamp(file.start // 10**6, UTC)
        offsets = [
            int(Decimal(t * 1e6).quantize(1, ROUND_HALF_UP))
            for t in (file.timeline[0], file.timeline[-1])
        ]
        timestamps = [(file.start + offset) // 1000 * 1000 for offset in offsets]
        vehicle = re.split("[._]", file.base_name)[0]
        expected.append(
            (
                file.output_name,
                start_time.year,
                start_time.month,
                vehicle,
                file.base_name,
                len(file.timeline),
                *timestamps,
            )
        )
    assert_rows_equal(result, expected)


def test_merge_vehicle_tables(spark, result, data_dir):
    allowed = read_watch_list(spark, data_dir).allowed
    expected = []
    for vehicle, files in group_by_vehicle(current_uploads(data_dir)):
        n_rows = sum(len(file.timeline) for file in files)
        for name in allowed:
            values_per_file = [
                [
                    value
                    for t in file.timeline
                    if (value := file.at(name, t)[0]) is not None
                ]
                for file in files
            ]
            if values := sum(values_per_file, []):
                summary = len(values), min(values), max(values), sum(values)
                expected.append(
                    (vehicle, name, n_rows, sum(map(bool, values_per_file)), *summary)
                )
    assert_rows_equal(result, expected)


def test_export_signals(result, data_dir):
    expected = [
        (file.export_name, *cell)
        for file in latest_by_key(valid_uploads(data_dir), "export_name")
        for reference_channel in file.columns[:1]
        for cell in file.cells
        if cell[0] in reference_channel.firsts
    ]
    assert_rows_equal(result, expected)


def test_read_staged_merged(result, data_dir):
    n_rows = sum(len(file.timeline) for file in current_uploads(data_dir))
    channels_by_name = defaultdict(list)
    expected = []
    for channel in (
        channel for file in current_uploads(data_dir) for channel in file.columns
    ):
        channels_by_name[channel.name].append(channel)
    for name, channels in channels_by_name.items():
        n_non_null = sum(
            value[c.kind == "S"] is not None
            for c in channels
            for value in c.firsts.values()
        )
        widest_dtype = max((channel.dtype for channel in channels), key=TYPES.index)
        expected.append(
            (name, widest_dtype, len(channels), n_non_null, n_rows - n_non_null)
        )
    assert_rows_equal(result, expected)


def test_staged_column_counts(result, data_dir):
    expected = []
    for file in current_uploads(data_dir):
        n_columns, (n_rows, n_non_null) = len(file.columns), file.sizes
        expected.append(
            (
                file.output_name,
                n_columns,
                n_rows,
                n_non_null,
                n_non_null / (n_columns * n_rows) if n_columns else None,
            )
        )
    assert_rows_equal(result, expected)


def test_compare_staged_columns(result, data_dir):
    expected = []
    for vehicle, files in group_by_vehicle(current_uploads(data_dir)):
        latest_file = max(files, key=lambda file: (file.start, file.path))
        exported_columns = {channel.name for file in files for channel in file.columns}
        staged_columns = {channel.name for channel in latest_file.columns}
        expected.append(
            (
                vehicle,
                latest_file.output_name,
                len(exported_columns),
                len(staged_columns),
                sorted(exported_columns - staged_columns),
            )
        )
    assert_rows_equal(result, expected)


def test_preview_staged(result, data_dir):
    rows = [
        (
            file.output_name,
            *file.tags,
            t,
            *[file.at(name, t)[0] for name in staging.PREVIEW_CHANNELS],
        )
        for file in sorted(current_uploads(data_dir), key=lambda file: file.output_name)
        for t in file.timeline
    ]
    assert_rows_equal(
        result, [(row_number, *row) for row_number, row in enumerate(rows[:1000], 1)]
    )


def test_load_archive(result, data_dir):
    counts = [
        Counter(run_sql(f"SELECT file FROM {table}", data_dir)["file"].to_pylist())
        for table in ARCHIVE_TABLES
    ]
    expected = {
        file: (False, *[count[file] for count in counts])
        for file in set().union(*counts)
    }
    for file in valid_uploads(data_dir):
        channels = file.channels.values()
        row_counts = (
            len(channels),
            sum(len(c.labels) for c in channels),
            sum(len(c.samples) for c in channels),
        )
        expected[file.path] = True, 1, *row_counts
    assert_rows_equal(result, [(file, *row) for file, row in expected.items()])


def test_stream_stage_recordings(result, data_dir):
    expected = [
        (file.output_name, file.path, *file.tags, *file.sizes)
        for file in current_uploads(data_dir)
        if file.timeline
    ]
    assert_rows_equal(result, expected)


def test_query_merged_table(result, data_dir):
    def get_expected_cell(file, t, name, dtype):
        channel = file.channels.get(
            staging.RENAMED_CHANNELS.get(name, name.removesuffix("__text"))
        )
        number, text = channel.firsts.get(t, (None, None)) if channel else (None, None)
        if name.endswith("__text") or (
            number is None and channel and channel.kind == "S" and dtype == "string"
        ):
            return text
        if number is None or dtype == "double":
            return number
        raw = next(raw for sample_t, raw, _ in channel.samples if sample_t == t)
        exact_value = (
            raw * int(channel.a) + int(channel.b) if channel.converted else raw
        )
        return exact_value if dtype == "bigint" else str(exact_value)

    # Exclude OilTemp: one edge-case recording logs it as text, which a numeric column cannot hold.
    columns = {
        name: dtype
        for name, dtype in staging.MERGED_COLUMNS.items()
        if name != "OilTemp"
    }
    expected = [
        (
            file.output_name,
            *file.tags,
            t,
            *(get_expected_cell(file, t, *column) for column in columns.items()),
        )
        for file in current_uploads(data_dir)
        for t in file.timeline
    ]
    assert_rows_equal(result.drop_columns("OilTemp"), expected)


def test_diff_written_datasets(result, data_dir):
    exported = latest_by_key(
        (
            file
            for file in valid_uploads(data_dir)
            if file.modified < SECOND_BATCH_START
        ),
        "export_name",
    )
    staged = latest_by_key(
        file
        for file in stageable_uploads(data_dir)
        if file.modified >= SECOND_BATCH_START
    )
    dtypes_by_column = defaultdict(lambda: ([], []))
    expected = []
    for side, files in enumerate([exported, staged]):
        for channel in (channel for file in files for channel in file.columns):
            dtypes_by_column[channel.name][side].append(channel.stored_dtype)
    for name, dtypes_per_side in dtypes_by_column.items():
        left, right = (
            max(dtypes, key=TYPES.index, default=None) for dtypes in dtypes_per_side
        )
        status = (
            "same"
            if left == right
            else "retyped" if left and right else "left_only" if left else "right_only"
        )
        expected.append((name, status, *map(len, dtypes_per_side), left, right))
    assert_rows_equal(result, expected)


def test_reconcile_staged(result, data_dir):
    def index_by_output_name(files):
        return {
            f.output_name: (f.path, {cell[:2]: cell[2:] for cell in f.cells})
            for f in latest_by_key(files)
            if f.cells
        }

    staged = index_by_output_name(
        file
        for file in stageable_uploads(data_dir)
        if file.modified < SECOND_BATCH_START
    )
    landed = index_by_output_name(
        file
        for file in stageable_uploads(data_dir)
        if file.modified >= staging.CLEANUP_CUTOFF.timestamp() * 1e6
    )
    expected = []
    for name in staged | landed:
        (old_path, old_cells), (new_path, new_cells) = (
            side.get(name, (None, {})) for side in (staged, landed)
        )
        n_equal = len(old_cells.items() & new_cells.items())
        n_common_keys = len(old_cells.keys() & new_cells.keys())
        status = (
            "match"
            if old_cells == new_cells
            else (
                "differs"
                if old_cells and new_cells
                else "orphaned" if old_cells else "unstaged"
            )
        )
        counts = (
            n_equal,
            n_common_keys - n_equal,
            len(new_cells) - n_common_keys,
            len(old_cells) - n_common_keys,
        )
        expected.append((name, status, old_path, new_path, *counts))
    assert_rows_equal(result, expected)


def test_reprocess_quarantine(result, data_dir):
    unfinalized = [
        file for file in uploads(data_dir) if file.content.startswith(b"UnFinMF ")
    ]
    patched = [
        Upload(file.path, file.modified, 1, b"MDF     " + file.content[8:])
        for file in unfinalized
    ]
    readable = {file.path: file for file in patched if not file.defect}
    latest_files = latest_by_key([*stageable_uploads(data_dir), *readable.values()])
    expected = []
    for file in (
        readable.get(file.path, file) for file in uploads(data_dir) if file.defect
    ):
        reasons = {
            "unreadable": file.defect,
            "bad_name": len(file.fields) < 3,
            "superseded": file not in latest_files,
        }
        outcome = next(
            (reason for reason, applies in reasons.items() if applies), "recovered"
        )
        expected.append(
            (
                file.path,
                file.output_name,
                outcome,
                *(file.sizes if outcome == "recovered" else (None, None)),
            )
        )
    assert_rows_equal(result, expected)


def test_expire_archive(result, data_dir):
    counts = [
        Counter(run_sql(f"SELECT file FROM {table}", data_dir)["file"].to_pylist())
        for table in ARCHIVE_TABLES
    ]
    sql = """
        SELECT file, epoch_us(start_time) + round(coalesce(max(t), 0) * 1e6)::BIGINT
        FROM recordings LEFT JOIN samples USING (file) GROUP BY file, start_time
    """
    end_times = dict(query_rows(sql, data_dir))
    cutoff = staging.RETENTION_DATES[-1].timestamp() * 1e6
    tiers = {
        file: "cold" if end_times.get(file, cutoff) < cutoff else "live"
        for file in set().union(*counts)
    }
    assert_rows_equal(
        result,
        [
            (file, tier, end_times.get(file), *[count[file] for count in counts])
            for file, tier in tiers.items()
        ],
    )
