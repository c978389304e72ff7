"""The decoder interface and the default MDF decoder.

A decoder takes a file's bytes and returns its header and channel groups, or raises ``DamagedFile``
to reject the file. Decoders run on executors. A decoder that wraps another library can return plain arrays:

    def read_log(content):
        t, speed = ...
        channel = Channel("Speed", 0, ArrayField(speed), Conversion(LINEAR, a=0.5, b=0.0))
        return DecodedRecording(start_micros, None, [make_array_group(t, [channel])])
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from signalyard.sources.mdf import SIGNATURE, Channel, DamagedFile, Group, Recording


class DecodedRecording(NamedTuple):
    """A recording's start time (microseconds since the Unix epoch), header comment and channel groups."""

    start_micros: int
    comment: str | None
    groups: list[Group]


Decoder = Callable[[memoryview], DecodedRecording]


class ArrayField:
    """A channel's raw samples as an array of integers, floats or byte strings, with an optional validity mask."""

    def __init__(self, samples: np.ndarray, valid: np.ndarray | None = None):
        self.kind = samples.dtype.kind
        self.bits = 8 * samples.itemsize
        self._samples = (
            samples.astype(f"{self.kind}8") if self.kind in "uif" else samples
        )
        self._valid = np.ones(len(samples), bool) if valid is None else valid

    def values(self, records: np.ndarray) -> np.ndarray:
        return self._samples[records]

    def validity(self, records: np.ndarray) -> np.ndarray:
        return self._valid[records]


def make_array_group(timestamps: np.ndarray, channels: list[Channel]) -> Group:
    """Build a group of :class:`ArrayField` channels with one sample per entry in ``timestamps`` (in seconds)."""
    return Group(
        np.arange(len(timestamps)), ArrayField(np.asarray(timestamps, float)), channels
    )


def read_mdf(content: memoryview, signature: bytes = SIGNATURE) -> DecodedRecording:
    """Read a sorted MDF 4 file with plain data blocks."""
    if len(content) == 0:
        raise DamagedFile("the file has no bytes", "empty")
    if content[: len(signature)] != signature:
        raise DamagedFile(
            "the file does not start with the MDF signature", "bad_signature"
        )
    recording = Recording(content)
    return DecodedRecording(recording.start_micros, recording.comment, recording.groups)
