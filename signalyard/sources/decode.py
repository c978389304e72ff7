"""Binary recordings as DataFrames.

Tasks only locate bytes. They hand over each file's catalog as one nested row, and its records as
chunks of parallel arrays: about nine bytes per sample, which is the form that is worth shuffling.
Everything else, from one row per sample onwards, is built-in expressions.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.names import is_recording
from signalyard.operators.expand import flat_map_rows
from signalyard.sources.decoders import DecodedRecording, Decoder, read_mdf
from signalyard.sources.mdf import Channel, DamagedFile, Group

# Sizes count cells of eight bytes. A part is a stretch of a recording's time that one task can stage.
CHUNK_CELLS = 100_000
PART_CELLS = 2_000_000

_DEFINITION_SCHEMA = (
    "channel: string, ordinal: int, kind: string, bits: int, "
    "conv_type: int, a: double, b: double, labels: map<bigint, string>"
)
_CATALOG_SCHEMA = (
    "defect string, cause string, start_time timestamp, header_comment string, "
    "n_groups bigint, n_records bigint, n_parts int, "
    f"channels array<struct<{_DEFINITION_SCHEMA}, group_id: bigint, n_samples: bigint, value_bits: int>>"
)
_CHUNK_SCHEMA = (
    "part int, group_id int, first_record bigint, seq array<bigint>, t array<double>, "
    f"channels array<struct<{_DEFINITION_SCHEMA}, raw_int: array<bigint>, raw_float: array<double>, "
    "raw_bytes: array<binary>, is_valid: array<boolean>>>"
)
_SAMPLE_COLUMNS = ["seq", "t", "raw_int", "raw_float", "raw_bytes", "is_valid"]


def _to_definition_row(channel: Channel) -> tuple:
    return (
        channel.name,
        channel.ordinal,
        channel.field.kind,
        channel.field.bits,
        *channel.conversion,
    )


def _infer_value_bits(channel: Channel, group: Group) -> int | None:
    """A signed width that holds the numbers of an integer channel's first samples; null for other channels.

    The records are only looked at if the definition alone allows more than 32 bits.
    """
    field, (_, a, b, labels) = channel.field, channel.conversion
    factor, offset, codes = (
        (1, 0, []) if a is None else (a, b or 0, [code for code, _ in labels or []])
    )
    if field.kind not in "ui" or factor % 1 or offset % 1:
        return None
    factor, offset = int(factor), int(offset)
    if 2**field.bits * abs(factor) + abs(offset) < 2**31:
        return 32

    listed = np.array(
        [code for code in codes if code >= 0 or field.kind == "i"], f"{field.kind}8"
    )

    def width(values: np.ndarray) -> int:
        values = values[~np.isin(values, listed)] if len(listed) else values
        extremes = (
            [int(raw) * factor + offset for raw in (values.min(), values.max())]
            if len(values)
            else [0]
        )
        return 1 + max(max(extreme, ~extreme) for extreme in extremes).bit_length()

    values = field.values(group.records)
    if width(values) <= 32:
        return 32
    return width(
        values[np.unique(group.master.values(group.records), return_index=True)[1]]
    )


def _count_cells_per_record(group: Group) -> int:
    return 1 + sum(math.ceil(channel.field.bits / 64) for channel in group.channels)


def _count_parts(recording: DecodedRecording, part_cells: int) -> int:
    return max(
        math.ceil(
            sum(
                len(group.records) * _count_cells_per_record(group)
                for group in recording.groups
            )
            / part_cells
        ),
        1,
    )


def _part_boundaries(recording: DecodedRecording, part_cells: int) -> np.ndarray:
    """The instants that cut a recording into parts of about equal size."""
    n_parts = _count_parts(recording, part_cells)
    if n_parts == 1:
        return np.empty(0)
    milestones = [
        group.master.values(
            group.records[
                :: max(part_cells // (64 * _count_cells_per_record(group)), 1)
            ]
        )
        for group in recording.groups
        if len(group.records)
    ]
    ordered = np.sort(np.concatenate(milestones))
    return ordered[np.arange(1, n_parts) * len(ordered) // n_parts]


def _inspect_file(
    content: memoryview, decoder: Decoder, part_cells: int, measure: bool
) -> Iterator[tuple]:
    try:
        recording = decoder(content)
    except DamagedFile as damage:
        yield damage.defect, str(damage), *[None] * 6
        return
    groups = recording.groups
    channels = [
        (
            *_to_definition_row(channel),
            group_id,
            len(group.records),
            _infer_value_bits(channel, group) if measure else None,
        )
        for group_id, group in enumerate(groups)
        for channel in group.channels
    ]
    sizes = (
        len(groups),
        sum(len(group.records) for group in groups),
        _count_parts(recording, part_cells),
    )
    yield None, None, recording.start_micros, recording.comment, *sizes, channels


def _decode_raw_columns(
    path: str, channel: Channel, records: np.ndarray, wrap_unsigned: bool
) -> tuple:
    """The channel's values in the one of its three raw columns that suits its kind."""
    values = channel.field.values(records)
    if channel.field.kind == "u" and not wrap_unsigned and values.max() >= 2**63:
        raise OverflowError(
            f"{path}: channel {channel.name} has an unsigned value of 2^63 or more"
        )
    if channel.field.kind in "ui":
        return values.view(np.int64), (), ()
    return ((), values, ()) if channel.field.kind == "f" else ((), (), values.tolist())


def _decode_file_chunks(
    path: str,
    content: memoryview,
    decoder: Decoder,
    names: Collection[str] | None,
    part_cells: int,
    wrap: bool,
) -> Iterator[tuple]:
    try:
        recording = decoder(content)
    except DamagedFile:
        return
    boundaries = _part_boundaries(recording, part_cells)
    first_record = 0
    for group_id, group in enumerate(recording.groups):
        channels = [
            channel
            for channel in group.channels
            if names is None or channel.name in names
        ]
        step = max(CHUNK_CELLS // _count_cells_per_record(group), 1)
        for start in range(0, len(group.records), step):
            clock = group.master.values(group.records[start : start + step])
            parts = np.searchsorted(boundaries, clock, side="right")
            for part in np.unique(parts).tolist():
                rows = np.flatnonzero(parts == part)
                records = group.records[start + rows]
                columns = [
                    (
                        *_to_definition_row(one),
                        *_decode_raw_columns(path, one, records, wrap),
                        one.field.validity(records),
                    )
                    for one in channels
                ]
                yield part, group_id, first_record, start + rows, clock[rows], columns
                first_record += len(rows)


def inspect_files(
    files: DataFrame, decoder: Decoder = read_mdf, measure: bool = False
) -> DataFrame:
    """One row per ``.mf4`` file, with its catalog in place of its ``content``.

    A sound file has its header, sizes and an array of ``channels``. Any other has a ``defect``,
    which is ``empty``, ``bad_signature`` or ``damaged``, and a ``cause``. No record is read, unless
    ``measure`` asks for the ``value_bits`` that each integer channel needs.
    """
    recordings = files.filter(is_recording(F.col("path")))
    catalog = partial(
        _inspect_file, decoder=decoder, part_cells=PART_CELLS, measure=measure
    )
    return flat_map_rows(
        recordings, catalog, ["content"], _CATALOG_SCHEMA, drop=["content"]
    )


def filter_valid_files(catalog: DataFrame) -> DataFrame:
    """The inspected files that have no defect."""
    return catalog.filter(F.col("defect").isNull())


def get_parse_errors(catalog: DataFrame) -> DataFrame:
    """``path, defect, cause`` of the inspected files that cannot be decoded."""
    return catalog.filter(F.col("defect").isNotNull()).select("path", "defect", "cause")


def explode_catalog_channels(catalog: DataFrame) -> DataFrame:
    """One row per inspected file and channel; masters are not channels."""
    return catalog.select("path", F.inline("channels")).select(
        "path",
        "channel",
        "ordinal",
        "group_id",
        "kind",
        "bits",
        "conv_type",
        "a",
        "b",
        "n_samples",
    )


def explode_catalog_labels(catalog: DataFrame) -> DataFrame:
    """One row per inspected file, channel and code of its value-to-text table."""
    channels = catalog.select("path", F.inline("channels"))
    return channels.select(
        "path", "channel", F.explode("labels").alias("code", "label")
    )


def decode_chunks(
    files: DataFrame,
    names: Sequence[str] | None = None,
    decoder: Decoder = read_mdf,
    wrap_unsigned: bool = False,
) -> DataFrame:
    """The records of the sound ``.mf4`` files in chunks of bounded size, in place of ``content``.

    Only the channels in ``names`` are decoded, but every group's clock is. All records of one
    instant have the same ``part``. The records of a chunk are numbered on from ``first_record``, and
    no two in a file get the same number.

    An unsigned value of 2^63 or more is an error. With ``wrap_unsigned`` it keeps its bits and so looks
    negative, which ``convert_arrays`` undoes.
    """
    wanted = None if names is None else frozenset(names)
    chunks = partial(
        _decode_file_chunks,
        decoder=decoder,
        names=wanted,
        part_cells=PART_CELLS,
        wrap=wrap_unsigned,
    )
    return flat_map_rows(
        files.filter(is_recording(F.col("path"))),
        chunks,
        ["path", "content"],
        _CHUNK_SCHEMA,
        drop=["content"],
    )


def explode_chunk_channels(chunks: DataFrame) -> DataFrame:
    """One row per chunk and channel, with the channel's definition and arrays of its samples."""
    return chunks.select("*", F.inline("channels")).drop("channels")


def explode_chunk_samples(per_channel: DataFrame) -> DataFrame:
    """One row per sample of :func:`chunk_channels`, with all other columns repeated."""
    arrays = [F.coalesce(name, F.array()).alias(name) for name in _SAMPLE_COLUMNS]
    return per_channel.select(
        *per_channel.drop(*_SAMPLE_COLUMNS).columns, F.inline(F.arrays_zip(*arrays))
    )


def decode_samples(
    files: DataFrame, names: Sequence[str] | None = None, decoder: Decoder = read_mdf
) -> DataFrame:
    """The raw samples of the sound ``.mf4`` files in long form, without a shuffle."""
    chunks = decode_chunks(files.select("path", "content"), names, decoder)
    return explode_chunk_samples(explode_chunk_channels(chunks)).select(
        "path", "channel", *_SAMPLE_COLUMNS
    )
