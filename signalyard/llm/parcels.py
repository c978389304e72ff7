"""Pack narrow numeric rows into compressed batches to reduce Spark shuffle and storage costs.

A corpus has about one n-gram per six bytes, and each would take forty bytes as a Spark row. A *packed batch*
is a single Spark row whose ``parcel`` column holds, in compressed columnar form, all rows that one input block
sends to one *shard*. Operators group batches by shard and choose the shard count so that each fits in memory.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData, SparkSession

from signalyard.llm.arrays import run_start_mask

PACKED_BATCH_SCHEMA = "shard int, n_rows int, parcel binary"
SHARD_ROWS = 1_200_000

_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "n_rows": pa.int32(), "parcel": pa.binary()}
)
_NARROW_BYTES = 3


def choose_shard_count(spark: SparkSession, n_rows: int) -> int:
    """Return a shard count that limits shards to about ``SHARD_ROWS`` rows and uses all cores."""
    return max(spark.sparkContext.defaultParallelism, -(-n_rows // SHARD_ROWS))


def hash_to_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map unsigned 64-bit hashes to shard ids by splitting the hash space into equal ranges."""
    return (((hashes >> 32) * np.uint64(n_shards)) >> 32).astype(
        np.min_scalar_type(n_shards)
    )


def group_by_shard(packed_df: DataFrame, n_shards: int) -> GroupedData:
    """Group packed batches by shard, with one partition per shard."""
    return packed_df.repartitionById(n_shards, "shard").groupBy("shard")


def _encode_column(values: np.ndarray) -> Iterator[np.ndarray]:
    """Encode a column as compressible buffers, using run-length encoding and byte planes for small values."""
    is_run_start = run_start_mask(values)
    values = values if is_run_start.all() else values.compress(is_run_start)
    is_wide = values >= 1 << 8 * _NARROW_BYTES
    wide = values[is_wide]
    narrow = values.astype("<u4")[~is_wide] if len(wide) else values.astype("<u4")
    byte_width = (int(narrow.max(initial=0)).bit_length() + 7) // 8
    yield np.concatenate(
        [np.packbits(is_run_start), np.packbits(is_wide), np.uint8([byte_width])]
    )
    yield wide
    yield from narrow.view(np.uint8).reshape(-1, 4).T[:byte_width].copy()


def _decode_column(stream: io.BytesIO, out: np.ndarray) -> None:
    def read_bytes(n_bytes: int) -> np.ndarray:
        return np.frombuffer(stream.read(n_bytes), np.uint8)

    def read_bits(count: int) -> np.ndarray:
        return np.unpackbits(read_bytes(-(-count // 8)), count=count).view(bool)

    is_run_start = read_bits(len(out))
    is_wide = read_bits(np.count_nonzero(is_run_start))
    byte_width = read_bytes(1)[0]
    wide = read_bytes(8 * np.count_nonzero(is_wide)).view(np.uint64)
    byte_planes = np.zeros((len(is_wide) - len(wide), 4), np.uint8)
    for byte in range(byte_width):
        byte_planes[:, byte] = read_bytes(len(byte_planes))
    values = narrow = byte_planes.view("<u4").ravel()
    if len(wide):
        values = np.empty(len(is_wide), np.uint64)
        values[is_wide], values[~is_wide] = wide, narrow
    out[:] = (
        values if len(values) == len(out) else values.take(np.cumsum(is_run_start) - 1)
    )


def pack_by_shard(shard_ids: np.ndarray, columns: Sequence[np.ndarray]) -> pa.Table:
    """Pack rows of 64-bit columns into one batch per distinct shard id, preserving row order."""
    sort_idx = np.argsort(shard_ids, kind="stable")
    # A row-major layout needs one memory fetch per row instead of one per column.
    matrix = np.column_stack([column.view(np.uint64) for column in columns])
    compressor = zstandard.ZstdCompressor(level=1)
    batches = []
    for row_idx in np.split(
        sort_idx, np.flatnonzero(run_start_mask(shard_ids[sort_idx]))
    )[1:]:
        stream, chunks = compressor.compressobj(), []
        for column in matrix.take(row_idx, axis=0).T.copy():
            for buffer in _encode_column(column):
                chunks += [
                    stream.compress(buffer),
                    stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
                ]
        payload = b"".join([*chunks, stream.flush()])
        batches.append(
            {
                "shard": int(shard_ids[row_idx[0]]),
                "n_rows": len(row_idx),
                "parcel": payload,
            }
        )
    return pa.Table.from_pylist(batches, _ARROW_SCHEMA)


def pack_rows(shard_id: int, columns: Sequence[np.ndarray]) -> pa.Table:
    """Pack all rows into a single batch for ``shard_id``."""
    return pack_by_shard(
        np.full(len(columns[0]), shard_id, np.min_scalar_type(shard_id)), columns
    )


def append_packed_columns(batch: pa.Table, columns: Sequence[np.ndarray]) -> pa.Table:
    """Append columns to a single packed batch without repacking its existing columns."""
    new_batch = pack_rows(batch["shard"][0].as_py(), columns)
    return new_batch.set_column(
        2,
        "parcel",
        pc.binary_join_element_wise(batch["parcel"], new_batch["parcel"], b""),
    )


def unpack_columns(batches: pa.Table, n_columns: int) -> list[np.ndarray]:
    """Unpack the first ``n_columns`` columns of all batches as unsigned 64-bit integer arrays."""
    row_counts = batches["n_rows"].to_pylist()
    columns = [np.empty(sum(row_counts), np.uint64) for _ in range(n_columns)]
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    for n_rows, payload in zip(row_counts, batches["parcel"]):
        stream = io.BytesIO(
            decompressor.decompressobj(read_across_frames=True).decompress(
                payload.as_buffer()
            )
        )
        for column in columns:
            _decode_column(stream, column[offset : offset + n_rows])
        offset += n_rows
    return columns
