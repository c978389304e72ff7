"""Small tables that cover edge cases. All data here is synthetic, including the corrupt files and malformed text."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from signalyard.schemas import TABLE_SCHEMAS
from tests.support.mdf_writer import START_NS, Signal, build_recording

ARROW_TYPES = {
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
}
DAY_NS = 86_400 * 10**9

TEXTS = [
    b"lap\0\0",
    b"",
    b"\0",
    b"a\0b\0",
    b"a\xff",
    "ä ".encode(),
    b" +4. ",
    b"-.5",
    b"1e3",
    b"1d",
    b"nan",
    b"1e999",
]
TEXTS += [b"3,5", b"7\n", b".", b"\xed\xa0\x80"]

# Maps each channel to its possible definitions, as (kind, bits, conv_type, a, b), and its possible raw values.
CHANNELS = {
    "Speed": (
        [("u", 16, 1, 0.25, None), ("u", 16, 7, 0.5, 0.0)],
        [0, 0, 1, 3, 80, 255],
    ),
    "AccelX": ([("i", 16, 1, 0.5, 0.0)], [-9, -7, -6, -6, -5, 2]),
    "Brake": ([("u", 8, 7, 0.4, 0.0)], [0, 10, 200, 255]),
    "Pedal": ([("u", 8, 7, 0.5, 0.0), ("S", 32, None, None, None)], [0, 7, 255]),
    "Cruise": ([("u", 8, 7, None, None), ("V", 8, None, None, None)], [0, 1, 255]),
    "Gear": ([("u", 8, 7, 1.0, -3.0)], [1, 4, 255]),
    "Rpm": ([("u", 16, 1, 0.5, 0.0)], [0, 199, 200, 2500, 3100]),
    "Torque": (
        [("u", 16, 1, 2.0, -1000.0), ("i", 64, 1, 1.0, -501.0)],
        [0, 400, 500, 550, 600, 900],
    ),
    "OilTemp": ([("i", 32, 1, 1.0, -40.0), ("u", 16, 1, 1.0, -40.5)], [100, 120, 125]),
    "Coolant": ([("u", 8, 2, 0.5, 0.5)], [70, 80, 95]),
    "GearboxTemp": ([("u", 16, 7, 0.5, -60.0)], [200, 255, 300, 320]),
    "AxleTemp1": ([("u", 32, None, None, None)], [30, 45, 50]),
    "Altitude": ([("f", 32, 1, 2.0, 0.0)], [1.5, 1.5, 1.5, math.nan, math.inf]),
    "Latitude": (
        [("f", 64, None, None, None)],
        [-0.0021, -0.0005, 0.0, 0.0015, 0.0042],
    ),
    "Longitude": ([("f", 64, None, None, None)], [-179.9995, 179.9985, 179.9995]),
    "Grade": ([("i", 16, 1, 0.125, 0.0)], [-8, 0, 3, 5]),
    "ClockHour": ([("u", 8, None, None, None)], [0, 11, 23]),
    "ClockMinute": ([("u", 8, None, None, None)], [0, 59]),
    "ClockSecond": ([("u", 8, 1, 0.25, 0.0)], [0, 239]),
    "ClockOffset": ([("i", 8, None, None, None)], [-8, 0, 2]),
    "Marker": (
        [("S", 64, None, None, None), ("S", 64, 1, 0.5, 0.0), ("u", 8, 7, 1.0, 0.0)],
        [1, 2],
    ),
    "Ticks": ([("u", 64, 1, 3.0, 1.0)], [2**53 + 1, 2**61 + 1]),
    "Fault": ([("u", 8, 7, 1.0, 0.0)], [255]),
    **{
        name: ([("u", 8, 0, None, None)], [1])
        for name in ["speed", "Vin", "T", "pedal__TEXT", "Öl", "öl", "a.b`c"]
    },
}
MAIN_CLOCK_CHANNELS = {
    "OilTemp",
    "Coolant",
    "GearboxTemp",
    "AxleTemp1",
    "Latitude",
    "Longitude",
}
# Steps fall at and near the report thresholds; the longest ones skip entire time slices.
TIME_STEPS = [0.25] * 12 + [
    0.5,
    0.5,
    1,
    1,
    1.25,
    2,
    2.25,
    5,
    5.25,
    10,
    10.25,
    0,
    -0.5,
    2**-21,
    60,
    700,
]
START_OFFSETS = {
    "/a/V1_Data1_F001_2024-10-31_23-58-00.mf4": 0,
    "/b/V1_Data1_F001_2024-10-31_23-58-00.mf4": 0,
    "/a/V1_Data2_F001_2024-02-30_00-00-00.mf4": 3,
    "/a/V1_Data1_F004_2024-10-06_02-15-00.mf4": 900.0009995,
    "/a/V1_Data1_007_2024-11-01 00:30:00.mf4": 20_000,
    "/a/V1_Data1_F002_2024-11-01_24-00-00.mf4": 200_000,
    "/a/V1_Data1_F9x_2024-1-1_01-01-01.mf4": 200_010,
    "/a/007_Data1_010.mf4": -783_000_000,
    "/a/007_Data1_012.mf4": 50,
    "/a/V2.old_run.mf4": 10,
    "/a/V2.mf4": 10,
    "/a/V2_.mf4": 20,
    "mf4": 30,
    "/a/V3_Data1_F001_no_header.mf4": None,
}


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write every table to the folder as Parquet, leaving unspecified tables empty."""
    for table, ddl in TABLE_SCHEMAS.items():
        schema = pa.schema(
            [
                (name, ARROW_TYPES[dtype])
                for name, dtype in map(str.split, ddl.split(","))
            ]
        )
        records = [dict(zip(schema.names, row)) for row in rows.get(table, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{table}.parquet"
        )
    return str(folder)


def _generate_timestamps(rng: random.Random) -> list[float]:
    timestamps = [rng.choice([-12.0, -0.0, 0.0, 283.0])]
    for step in [0.5] * 70 + rng.choices(TIME_STEPS, k=70):
        timestamps.append(timestamps[-1] + step)
    return timestamps


def _samples(
    rng: random.Random,
    file: str,
    channel: str,
    kind: str,
    raw_values: list,
    timestamps: list[float],
) -> list[tuple]:
    rows, raw = [], raw_values[0]
    for position, t in enumerate(timestamps):
        raw = rng.choice(raw_values) if rng.random() < 0.4 else raw
        if rng.random() < 0.04:
            continue
        value = (
            None if rng.random() < 0.02 else rng.choice(TEXTS) if kind in "SV" else raw
        )
        columns = [value if kind in kinds else None for kinds in ("ui", "f", "SV")]
        columns = [None, 1.0, None] if rng.random() < 0.002 else columns
        rows += [
            (file, channel, 9_000 * position, t, *columns, rng.random() > 0.03)
        ] * rng.choice([1] * 9 + [3])
    return rows


def generate_archive(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table except `landing_files`."""
    rng = random.Random(seed)
    base_time = datetime(2024, 10, 31, 23, 58, tzinfo=UTC)
    comments = [
        None,
        "x Car: [T 1] y]",
        "Car: [] Car: [b]",
        "Car: [open",
        "car: [a] Car: [ two\nlines ]",
    ]
    recordings = [("/a/V1_Data1_F009_bare.mf4", base_time + timedelta(hours=1), None)]
    channels, labels, samples = [], [], []
    for file, start_offset in START_OFFSETS.items():
        if start_offset is not None:
            recordings.append(
                (
                    file,
                    base_time + timedelta(seconds=start_offset),
                    rng.choice(comments),
                )
            )
        group_timestamps = [_generate_timestamps(rng)]
        group_timestamps.append([t + 0.125 for t in group_timestamps[0][::2]])
        for channel, (definitions, raw_values) in CHANNELS.items():
            definition = rng.choice(definitions[:1] + definitions)
            group_id = int(channel not in MAIN_CLOCK_CHANNELS and rng.random() < 0.3)
            if rng.random() > 0.04:
                channels.append(
                    (file, channel, rng.randrange(20), group_id, *definition)
                )
            if definition[2] == 7 or rng.random() < 0.1:
                labels += [
                    (file, channel, code, rng.choice(["SNA", "sna", "", "12"]))
                    for code in (1, 255)
                ]
            if rng.random() > 0.05:
                samples += _samples(
                    rng,
                    file,
                    channel,
                    definition[0],
                    raw_values,
                    group_timestamps[group_id],
                )
    channels.append(
        ("/a/V4_Data1_F001_silent.mf4", "Speed", 0, 0, "u", 8, None, None, None)
    )
    labels.append(("/a/only_labels.mf4", "Gear", 1, "R"))
    rng.shuffle(samples)

    files = [*START_OFFSETS, "/unknown.mf4"]
    pairs = [
        (files[0], files[0]),
        (files[1], files[-1]),
        (files[1], files[-1]),
        (files[-1], files[0]),
    ]
    pairs += zip(files, files[2:])
    watched_channels = [
        "Speed",
        "Never",
        "Pedal",
        "Cruise",
        "Torque",
        "OilTemp",
        "Brake",
        "Marker",
        "Gear",
        "Öl",
        "Rpm",
    ]
    return {
        "recordings": recordings,
        "channels": channels,
        "value_labels": labels,
        "samples": samples,
        "recording_pairs": [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "watch_list": [
            (name, position // 2, name not in ("Gear", "Rpm"))
            for position, name in enumerate(watched_channels)
        ],
    }


def make_upload(path: str, content: bytes, day: int = 1) -> tuple:
    """Build a `landing_files` row for a file uploaded on the given day of January 2025."""
    return path, datetime(2025, 1, day, tzinfo=UTC), len(content), content


def make_speed_recording(*values: int, **header) -> bytes:
    """Build a recording with a single Speed channel sampled once per second."""
    return build_recording(
        (list(range(len(values))), [Signal("Speed", values, scale=(0.5, 0))]), **header
    )


def make_all_features_recording() -> bytes:
    """Build a recording that exercises every supported format feature."""
    fast_signals = [
        Signal("Frame", [b"\1\0"] * 6, "V", 32),
        Signal(
            "Speed",
            [10, 20, 99, 40, 50, 60],
            scale=(0.25, 0),
            invalid=[1],
            big_endian=True,
        ),
        Signal("speed", [1.5, math.nan, 2, math.inf, -0.0, 3], "f", 32),
        Signal(
            "Pedal",
            [0, 255, 3, 254, 7, 7],
            bits=8,
            scale=(0.5, 0),
            labels=[(255, "SNA"), (254, ""), (255, "x")],
        ),
        Signal("Pedal__text", [1] * 6, bits=8),
        Signal(
            "Cruise",
            [0, 1, 1, 0, 2, 2],
            bits=2,
            bit_offset=3,
            labels=[(0, "OFF"), (1, "ON")],
        ),
    ]
    slow_signals = [
        Signal("Speed", [1, 2, 3]),
        Signal("OilTemp", [-5, 2**31 - 1, -(2**31)], "i", 32, scale=(1, -40)),
        Signal("Ticks", [2**53 + 1, 2**63 - 1, 0], bits=64),
        Signal(
            "Torque",
            [-2048, 2047, -1],
            "i",
            12,
            conv_type=2,
            invalid=[0, 1, 2],
            big_endian=True,
        ),
        Signal("VIN", [b"ab\0c", b"", b"\xff"], "S", 64),
        Signal("a.b`c [°C]", [1, 2, 3], bits=32),
        Signal("Gear", [9, 9, 9], bits=8, scale=(1, 0), labels=[(9, "12")]),
    ]
    return build_recording(
        ([], [Signal("Rpm", [])]),
        ([0.0, 1.0, 1.0, 2.0, -0.0, -0.0000005], fast_signals),
        ([0.5, 1.0, 1.0 + 2**-40], slow_signals),
        ([7.0], []),
        comment="run Car: [Truck\n1] Rig: [2]",
    )


def landing_files() -> list[tuple]:
    full_recording = make_all_features_recording()
    text_recording = build_recording(
        ([0, 1], [Signal("OilTemp", [b"12", b"hot"], "S", 32), Signal("SPEED", [1, 2])])
    )
    rescaled_signals = [Signal("Cruise", [3], scale=(0.5, 0)), Signal("Brake", [4])]
    rescaled_recording = build_recording(
        ([0], rescaled_signals), start_ns=START_NS + 40 * DAY_NS
    )
    return [
        make_upload("/in/1/V1_Data1_F001_2025-01-01 10:00:00.mf4", full_recording),
        make_upload(
            "/in/2/V1_Data1_F001_2025-01-01_10_00_00.mf4", full_recording[:-9], day=12
        ),
        make_upload("/in/1/V1_Data1_F002_Prüfung #2 50%.mf4", full_recording, day=2),
        make_upload("/in/2/V1_Data1_F003.mf4", rescaled_recording, day=12),
        make_upload("/in/2/V1_Data1_F004.mf4", text_recording, day=13),
        make_upload(
            "/in/1/007_Data1_001.mf4",
            make_speed_recording(1, 2, 3, start_ns=START_NS - DAY_NS),
        ),
        make_upload("/in/2/007_Data1_001.mf4", make_speed_recording(8), day=11),
        make_upload("/in/3/007_Data1_001.mf4", make_speed_recording(9), day=11),
        make_upload("/in/1/007_Data1_002.mf4", make_speed_recording(4, 5)),
        make_upload("/in/2/007_Data1_002.mf4", build_recording(), day=10),
        make_upload("/in/1/_Data1_F001.mf4", make_speed_recording(6)),
        make_upload(
            "/in/1/V.5_Data1_F001.mf4",
            build_recording(([1.0], [Signal("Frame", [b""], "V", 8)])),
        ),
        make_upload("/in/1/V6_Data1_F001.mf4", build_recording(comment="")),
        make_upload("V2_short.mf4", make_speed_recording(7)),
        make_upload("/in/1/V3_Data1_F001.mf4", b""),
        make_upload("/in/1/V3_Data1_F002.mf4", b"UnFinMF " + full_recording[8:]),
        make_upload("/in/0/007_Data1_001.mf4", b"UnFinMF " + full_recording[8:], day=3),
        make_upload(
            "/in/4/V1_Data1_F003.mf4", b"UnFinMF " + full_recording[8:], day=20
        ),
        make_upload("/in/4/V1_short.mf4", b"UnFinMF " + full_recording[8:]),
        make_upload("/in/1/V7_Data1_F001.mf4", make_speed_recording(2, 4, 6)),
        make_upload("/in/2/V7_Data1_F001.mf4", make_speed_recording(2, 9), day=14),
        make_upload("/in/1/V3_Data1_F003.mf4", full_recording[:70]),
        make_upload("/in/1/V3_Data1_F004.MF4", full_recording),
        make_upload("/in/1/notes.log", b"made up"),
    ]


def write_all(folder: Path) -> str:
    return write_tables(folder, landing_files=landing_files(), **generate_archive())
