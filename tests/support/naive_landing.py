"""Reference implementation that decodes and stages landing files value by value, sharing no code with the library."""

from __future__ import annotations

import struct
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cache, cached_property
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.compare import collect_rows

SECOND_BATCH_START = 1_736_467_200 * 10**6
TYPES = ["int", "bigint", "double", "string"]


@dataclass
class Channel:
    name: str
    group_id: int
    kind: str
    bits: int
    conv_type: int | None = None
    a: float | None = None
    b: float | None = None
    labels: dict[int, str] = field(default_factory=dict)
    samples: list[tuple] = field(default_factory=list)

    @property
    def converted(self) -> bool:
        return self.kind in "uif" and self.a is not None

    @property
    def dtype(self) -> str:
        if self.kind == "S":
            return "string"
        if self.kind == "f" or (self.converted and (self.a % 1 or self.b % 1)):
            return "double"
        return (
            "int" if self.bits < 32 or (self.kind, self.bits) == ("i", 32) else "bigint"
        )

    @property
    def stored_dtype(self) -> str:
        overflows_int32 = any(
            not -(2**31) <= (number or 0) < 2**31 for number, _ in self.firsts.values()
        )
        return "bigint" if self.dtype == "int" and overflows_int32 else self.dtype

    def value(self, raw) -> tuple:
        """Convert a raw value to a ``(number, text)`` pair."""
        if self.kind == "S":
            try:
                return None, raw.decode().rstrip("\0")
            except UnicodeDecodeError:
                return None, None
        if self.kind == "V" or raw != raw:
            return None, None
        if not self.converted:
            return float(raw), None
        if self.kind != "f" and raw in self.labels:
            return None, self.labels[raw]
        return (
            raw * self.a + self.b
            if self.dtype == "double"
            else float(raw * int(self.a) + int(self.b))
        ), None

    @cached_property
    def firsts(self) -> dict[float, tuple]:
        return {t: self.value(raw) for t, raw, _ in reversed(self.samples)}


class Upload:
    def __init__(self, path: str, modified: int, length: int, content: bytes):
        self.path = path
        self.modified = modified
        self.content = content
        self.base_name = path.split("/")[-1]
        self.fields = self.base_name[:-4].split("_")
        self.export_name = self.base_name[:-4] + ".parquet"
        self.output_name = self.export_name.replace(" ", "_").replace(":", "_")
        self.channels: dict[str, Channel] = {}
        self.clocks: list[list[float]] = []
        self.defect = (
            "empty"
            if not length
            else None if content.startswith(b"MDF     ") else "bad_signature"
        )
        if not self.defect:
            try:
                self._read()
            except struct.error:
                self.defect = "damaged"

    def _block(self, offset: int) -> tuple[tuple, bytes]:
        length, n_links = struct.unpack_from("<QQ", self.content, offset + 8)
        *links, data = struct.unpack_from(
            f"<{n_links}Q{length - 24 - 8 * n_links}s", self.content, offset + 24
        )
        return links, data

    def _text(self, offset: int) -> str:
        return self._block(offset)[1].split(b"\0")[0].decode()

    def _read(self) -> None:
        links, data = self._block(64)
        self._text(self._block(links[1])[0][1])
        self.start = int.from_bytes(data[:8], "little") // 1000
        self.comment = self._text(links[5]) if links[5] else None
        while links[0]:
            links = self._block(links[0])[0]
            self._read_group(links)

    def _read_group(self, group_links: tuple) -> None:
        channel_group_links, channel_group_data = self._block(group_links[1])
        n_records, data_bytes, invalidation_bytes = struct.unpack(
            "<8xQ8xII", channel_group_data
        )
        record_size = data_bytes + invalidation_bytes
        payload = self._block(group_links[2])[1] if group_links[2] else b""
        records = [
            payload[row * record_size : (row + 1) * record_size]
            for row in range(n_records)
        ]
        channel_link = channel_group_links[1]
        timestamps = []
        while channel_link:
            links, data = self._block(channel_link)
            channel_link = links[0]
            offset, bits, flags, invalidation_bit = struct.unpack_from("<IIII", data, 4)
            kind = "uuiiff S  V"[data[2]]
            raw_values = [
                _decode_raw_value(
                    record[offset:], kind, bits, data[3], data[2] in (1, 3, 5)
                )
                for record in records
            ]
            name = self._text(links[2])
            if data[0] == 2:
                timestamps = raw_values
            elif name not in self.channels:
                valid = [
                    not (
                        flags & 2
                        and int.from_bytes(r[data_bytes:], "little") >> invalidation_bit
                        & 1
                    )
                    for r in records
                ]
                self.channels[name] = Channel(
                    name,
                    len(self.clocks),
                    kind,
                    bits,
                    samples=list(zip(timestamps, raw_values, valid)),
                )
                if links[4]:
                    self._read_rule(self.channels[name], links[4])
        self.clocks.append(timestamps)

    def _read_rule(self, channel: Channel, offset: int) -> None:
        links, data = self._block(offset)
        values = [value for (value,) in struct.iter_unpack("<d", data[24:])]
        if data[0] == 1:
            channel.b, channel.a = values
        if data[0] == 7:
            channel.labels = {
                int(code): self._text(link)
                for code, link in reversed(list(zip(values, links[4:])))
            }
            if self.content[links[-1] :].startswith(b"##CC"):
                self._read_rule(channel, links[-1])
        channel.conv_type = data[0]

    @property
    def tags(self) -> tuple:
        return *self.fields[:3], self.start // 1000 * 1000

    @property
    def timeline(self) -> list[float]:
        return sorted({t for timestamps in self.clocks for t in timestamps})

    @property
    def columns(self) -> list[Channel]:
        return [
            channel
            for channel in self.channels.values()
            if channel.kind != "V" and channel.samples
        ]

    @property
    def cells(self) -> list[tuple]:
        """Return ``(timestamp, channel name, number, text)`` for each non-null cell."""
        return [
            (t, c.name, *value)
            for c in self.columns
            for t, value in c.firsts.items()
            if value != (None, None)
        ]

    @property
    def sizes(self) -> tuple[int, int]:
        return len(self.timeline), len(self.cells)

    def at(self, name: str, t: float) -> tuple:
        return (
            self.channels[name].firsts.get(t, (None, None))
            if name in self.channels
            else (None, None)
        )


def _decode_raw_value(
    raw_bytes: bytes, kind: str, bits: int, bit_offset: int, big_endian: bool
):
    raw_bytes = raw_bytes[: (bit_offset + bits + 7) // 8]
    if kind in "SV":
        return raw_bytes
    if kind == "f":
        return struct.unpack("<>"[big_endian] + "fd"[bits == 64], raw_bytes)[0]
    value = (
        int.from_bytes(raw_bytes, "big" if big_endian else "little") >> bit_offset
    ) % 2**bits
    return value - 2**bits if kind == "i" and value >= 2 ** (bits - 1) else value


@cache
def uploads(data_dir: str) -> list[Upload]:
    rows = collect_rows(pq.read_table(Path(data_dir, "landing_files.parquet")))
    return [Upload(*row) for row in rows if row[0].endswith(".mf4")]


def valid_uploads(data_dir: str) -> list[Upload]:
    return [upload for upload in uploads(data_dir) if not upload.defect]


def latest_by_key(
    files: Iterable[Upload], key_attr: str = "output_name"
) -> list[Upload]:
    sorted_files = sorted(files, key=lambda upload: (upload.modified, upload.path))
    return list({getattr(upload, key_attr): upload for upload in sorted_files}.values())


def stageable_uploads(data_dir: str) -> list[Upload]:
    return [upload for upload in valid_uploads(data_dir) if len(upload.fields) >= 3]


def current_uploads(data_dir: str) -> list[Upload]:
    return latest_by_key(stageable_uploads(data_dir))
