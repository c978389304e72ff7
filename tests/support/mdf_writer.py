"""Builds small MDF 4.10 files for tests."""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

DATA_TYPES = {"u": 0, "i": 2, "f": 4, "S": 7, "V": 10}
START_NS = 1_735_725_600_123_999_999


@dataclass
class Signal:
    name: str
    values: Sequence
    kind: str = "u"
    bits: int = 16
    scale: tuple[float, float] | None = None
    labels: Sequence[tuple[int, str]] | None = None
    conv_type: int | None = None
    invalid: Sequence[int] | None = None
    big_endian: bool = False
    bit_offset: int = 0

    @property
    def width(self) -> int:
        return (self.bit_offset + self.bits + 7) // 8

    def encode(self, value) -> bytes:
        if self.kind in "SV":
            return value.ljust(self.width, b"\0")
        if self.kind == "f":
            return struct.pack(
                (">" if self.big_endian else "<") + {32: "f", 64: "d"}[self.bits], value
            )
        bit_pattern = (value % 2**self.bits) << self.bit_offset | (
            2**self.bit_offset - 1
        )
        return bit_pattern.to_bytes(self.width, "big" if self.big_endian else "little")


class _MdfBuilder:
    def __init__(self):
        self.content = bytearray(b"MDF     4.10    ".ljust(64, b"\0"))

    def block(self, tag: str, links: Sequence[int] = (), data: bytes = b"") -> int:
        self.content += bytes(-len(self.content) % 8)
        offset = len(self.content)
        length = 24 + 8 * len(links) + len(data)
        self.content += (
            struct.pack(
                f"<4s4xQQ{len(links)}Q", f"##{tag}".encode(), length, len(links), *links
            )
            + data
        )
        return offset

    def text(self, text: str) -> int:
        return self.block("TX", data=text.encode() + b"\0")

    def rule(
        self, conv_type: int, values: Sequence[float] = (), links: Sequence[int] = ()
    ) -> int:
        data = struct.pack(f"<B5xH16x{len(values)}d", conv_type, len(values), *values)
        return self.block("CC", [0, 0, 0, 0, *links], data)

    def conversion(self, signal: Signal) -> int:
        linear_link = self.rule(1, signal.scale[::-1]) if signal.scale else 0
        if signal.labels is not None:
            label_links = [self.text(label) for _, label in signal.labels]
            return self.rule(
                7,
                [code for code, _ in signal.labels],
                [*label_links, linear_link or self.text("other")],
            )
        return linear_link if signal.conv_type is None else self.rule(signal.conv_type)

    def group(
        self,
        timestamps: Sequence[float],
        signals: Sequence[Signal],
        next_group_link: int,
    ) -> int:
        fields = [Signal("time", timestamps, "f", 64), *signals]
        data_bytes = sum(field.width for field in fields)
        invalidation_bytes = (len(fields) + 7) // 8
        channel_link, offset = 0, data_bytes
        for index, field in reversed(list(enumerate(fields))):
            offset -= field.width
            channel_type = 0 if index else 2
            flags = 0 if field.invalid is None else 2
            data_type = DATA_TYPES[field.kind] + field.big_endian
            data = struct.pack(
                "<BxBBIIII52x",
                channel_type,
                data_type,
                field.bit_offset,
                offset,
                field.bits,
                flags,
                index,
            )
            channel_link = self.block(
                "CN",
                [
                    channel_link,
                    0,
                    self.text(field.name),
                    0,
                    self.conversion(field),
                    0,
                    0,
                    0,
                ],
                data,
            )
        channel_group_link = self.block(
            "CG",
            [0, channel_link, 0, 0, 0, 0],
            struct.pack("<8xQ8xII", len(timestamps), data_bytes, invalidation_bytes),
        )

        records = bytearray()
        for row in range(len(timestamps)):
            # Also set the invalidation bit for channels that do not declare one; readers must ignore it.
            flags = sum(
                1 << bit
                for bit, field in enumerate(fields)
                if field.invalid is None or row in field.invalid
            )
            records += b"".join(field.encode(field.values[row]) for field in fields)
            records += flags.to_bytes(invalidation_bytes, "little")
        return self.block(
            "DG",
            [
                next_group_link,
                channel_group_link,
                self.block("DT", data=records) if records else 0,
                0,
            ],
            bytes(8),
        )


def build_recording(
    *groups: tuple[Sequence[float], Sequence[Signal]], start_ns=START_NS, comment=None
) -> bytes:
    """Build an MDF file from channel groups, each given as a ``(timestamps, signals)`` pair."""
    builder = _MdfBuilder()
    header_offset = builder.block("HD", [0] * 6, struct.pack("<Q24x", start_ns))
    history_link = builder.block(
        "FH", [0, builder.block("MD", data=b"<FHcomment/>\0")], bytes(16)
    )
    comment_link = 0 if comment is None else builder.text(comment)
    first_group_link = 0
    for timestamps, signals in reversed(groups):
        first_group_link = builder.group(timestamps, signals, first_group_link)
    struct.pack_into(
        "<6Q",
        builder.content,
        header_offset + 24,
        first_group_link,
        history_link,
        0,
        0,
        0,
        comment_link,
    )
    return bytes(builder.content)
