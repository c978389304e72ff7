"""Array helpers for use inside Spark tasks. Ragged lists are stored as a flat value array plus list lengths."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

# Bytes of text that a task processes at once: about a million words.
BLOCK_BYTES = 6 << 20
# Per-text operations do not benefit from larger blocks, and use many times the block size in memory.
TEXT_BLOCK_BYTES = 1 << 20

# Rows hashed per chunk, small enough to stay in the CPU cache during mixing.
_CACHED_ROWS = 16_384
_LONG_WORD_BYTES = 32
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# SplitMix64 constants.
_SEED = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def blocks(
    batches: Iterable[pa.RecordBatch], n_bytes: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Rebatch by ``text`` size into blocks of about ``n_bytes`` (default ``BLOCK_BYTES``). Texts are never split."""
    n_bytes = n_bytes or BLOCK_BYTES
    pending, remaining_bytes = [], n_bytes
    for batch in batches:
        while batch.num_rows:
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 8
            )
            n_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1,
                batch.num_rows,
            )
            pending.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - int(cumulative_bytes[n_rows - 1])
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], n_bytes
    if pending:
        yield pa.concat_batches(pending)


def iter_text_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield the texts in blocks of about ``TEXT_BLOCK_BYTES``, then release unused memory to the OS.

    Spark reuses Python workers, so each would otherwise retain its peak memory through all later jobs.
    """
    yield from (
        block["text"]
        for block in blocks([pa.record_batch({"text": texts})], TEXT_BLOCK_BYTES)
    )
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flat array, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    sums = np.zeros(len(lengths), values.dtype)
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0]
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from ``data`` and byte offsets, without copying ``data``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        values.buffers()[1], np.int64, len(values) + 1, 8 * values.offset
    )
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that is true at the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def _argsort_by_high_bits(keys: np.ndarray) -> np.ndarray:
    """Argsort ``keys`` by their high bits. Packing the indices into the low bits allows a faster plain sort."""
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    return (
        np.sort(keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)) & index_mask
    ).view(np.int64)


class KeyGroups:
    """Array indices grouped by 64-bit key. Groups with the same value in ``by`` are adjacent."""

    def __init__(self, keys: np.ndarray, by: np.ndarray | None = None):
        keys = keys.view(np.uint64)
        self.order = _argsort_by_high_bits(keys)
        sorted_keys = keys[self.order]
        if (sorted_keys[1:] < sorted_keys[:-1]).any():
            self.order = self.order[np.argsort(sorted_keys, kind="stable")]
            sorted_keys = keys[self.order]
        self.starts = np.flatnonzero(run_start_mask(sorted_keys))
        self.sizes = np.diff(self.starts, append=len(keys))
        if by is not None:
            group_order = _argsort_by_high_bits(
                by.view(np.uint64)[self.order[self.starts]] << 32
            )
            self.sizes = self.sizes[group_order]
            self.order = self.order[ranges(self.starts[group_order], self.sizes)]
            self.starts = lengths_to_offsets(self.sizes)[:-1]
        self.examples = self.order[self.starts]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by group."""
        return np.add.reduceat(values[self.order], self.starts)

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Scatter each group's value back to the original positions of its members."""
        values = np.empty(len(self.order), group_values.dtype)
        values[self.order] = np.repeat(group_values, self.sizes)
        return values


class VectorizedHashTable:
    """A hash table with vectorized lookups that maps unique 64-bit keys to values or rows of values."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float = 0):
        self.keys = pd.Index(keys.view(np.uint64))
        self.values = np.concatenate(
            [values, np.full((1, *values.shape[1:]), default, values.dtype)]
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values.take(self.keys.get_indexer(keys.view(np.uint64)), axis=0)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys and their values."""
        return self.keys.to_numpy(), self.values[:-1]


def hash_rows(
    columns: Sequence[np.ndarray],
    n_rows: int | None = None,
    seeds: np.ndarray | int = _SEED,
) -> np.ndarray:
    """Compute a 64-bit hash of each row of 64-bit columns.

    Pass the hashes of preceding columns as ``seeds`` to hash incrementally. ``n_rows`` is only required
    if ``columns`` may be empty.
    """
    hashes = np.full(len(columns[0]) if n_rows is None else n_rows, seeds, np.uint64)
    for start in range(0, len(hashes), _CACHED_ROWS):
        chunk = hashes[start : start + _CACHED_ROWS]
        for column in columns:
            chunk ^= column[start : start + _CACHED_ROWS].view(np.uint64)
            for multiplier in _MULTIPLIERS:
                chunk *= np.uint64(multiplier)
                chunk ^= chunk >> 32
    return hashes


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word count of each text and a 64-bit hash of each ASCII-lowercased word. Nulls have no words."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string()).fill_null("")), "", " " * 8
    )
    data, offsets = get_bytes_and_offsets(padded)
    boundaries = np.flatnonzero(
        np.diff((data != 32) & ((data < 9) | (data > 13)), prepend=False)
    )
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def update_hashes(
        hashes: np.ndarray, positions: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        return hash_rows(
            [
                uint64_windows[positions]
                & _BYTE_PREFIX_MASKS.take(remaining_bytes, mode="clip")
            ],
            seeds=hashes,
        )

    # Hash words in vectorized passes of eight bytes. Only the rare long words are hashed individually.
    hashes, pending = update_hashes(
        lengths.view(np.uint64) * np.uint64(_SEED), starts, lengths
    ), np.flatnonzero(lengths > 8)
    for n_hashed in range(8, _LONG_WORD_BYTES, 8):
        hashes[pending] = update_hashes(
            hashes[pending], starts[pending] + n_hashed, lengths[pending] - n_hashed
        )
        pending = pending[lengths[pending] > n_hashed + 8]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[start : start + length])
        for start, length in zip(starts[pending], lengths[pending])
    ]
    return np.diff(np.searchsorted(starts, offsets)), hashes


def pad_lists(
    values: np.ndarray, lengths: np.ndarray, before: int, after: int
) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad each list on both sides and return the flat array and the start offset of each padded list."""
    offsets = lengths_to_offsets(lengths + before + after)
    padded = np.zeros(offsets[-1], values.dtype)
    padded[ranges(offsets[:-1] + before, lengths)] = values
    return padded, offsets[:-1]


class _CloudpickleWrapper(NamedTuple):
    value: Any

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object with cloudpickle so that its code is included. Each Python worker caches it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
