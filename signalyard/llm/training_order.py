"""Write token ids to binary shards in training order.

Documents are terminated with an end token, concatenated into one stream and split into fixed-length
sequences. A keyed permutation assigns each sequence a *slot*, its index in the training order. Each
slot range is one *shard*: a flat file of little-endian ids in which the n-th sequence starts at n times
a fixed stride. A trainer reads the shards sequentially and needs only a slot number to resume.

    shard-000000.bin ...    the sequences
    documents/              Parquet: each document's position in the stream
    sequences/              Parquet: each slot's sequence, shard, offset, length and checksum
    manifest.json           the ``ShardLayout``; written last, so it doubles as a success marker
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    ranges,
)
from signalyard.llm.feistel import Permutation
from signalyard.llm.running import exclusive_running_sum
from signalyard.llm.tokens import pack_token_ids
from signalyard.storage import Folder
from signalyard.workspace import scratch_table

MANIFEST_FILE = "manifest.json"
# Number of hash bins for documents in the stream. Only the bin sizes are collected to the driver.
STREAM_BINS = 1 << 17

_PIECES_SCHEMA = "slot long, position long, tokens binary"
_SEQUENCES_SCHEMA = (
    "slot long, sequence long, shard long, byte_offset long, n_tokens long, crc32 long"
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate any sequence. The last sequence of the stream is padded with ``end_id``."""

    n_tokens: int
    sequence_length: int
    sequences_per_shard: int
    token_bytes: int
    end_id: int
    key: str

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.sequence_length * self.token_bytes

    @property
    def dtype(self) -> np.dtype:
        return np.dtype(f"<u{self.token_bytes}")

    @property
    def permutation(self) -> Permutation:
        return Permutation(self.n_sequences, self.key)

    def slots(self, first_shard: int, end_shard: int) -> range:
        """Return the slot range of the shards from ``first_shard`` to ``end_shard`` (exclusive)."""
        return range(
            first_shard * self.sequences_per_shard,
            min(end_shard * self.sequences_per_shard, self.n_sequences),
        )


def _shard_filename(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def _assign_stream_bins(docs: DataFrame, token_bytes: int, end_id: int) -> DataFrame:
    """Pack each document's tokens and assign a bin and an offset within it, independent of input partitioning."""
    tokens = F.concat(
        pack_token_ids("ids", token_bytes),
        F.lit(end_id.to_bytes(token_bytes, "little")),
    )
    packed = docs.select("doc_id", tokens.alias("tokens")).withColumn(
        "content", F.xxhash64("tokens")
    )
    binned = packed.withColumn(
        "bin", F.pmod(F.xxhash64("doc_id", "content"), F.lit(STREAM_BINS))
    )
    with_counts = binned.withColumn(
        "n_tokens", (F.length("tokens") / token_bytes).cast("long")
    )
    return with_counts.withColumn(
        "offset", exclusive_running_sum("n_tokens", ["bin"], ["doc_id", "content"])
    ).drop("content")


def _split_at_sequence_boundaries(
    stream: DataFrame, layout: ShardLayout, slots: range
) -> DataFrame:
    """Split documents at sequence boundaries and keep the chunks whose slot is in ``slots``."""
    seq_len = layout.sequence_length
    token_bytes = layout.token_bytes

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = get_bytes_and_offsets(batch["tokens"])
            doc_starts = batch["start"].to_numpy()
            n_chunks = (
                (doc_starts + np.diff(offsets) // token_bytes - 1) // seq_len
                - doc_starts // seq_len
                + 1
            )
            sequence_ids = ranges(doc_starts // seq_len, n_chunks)
            chunk_starts = np.maximum(
                sequence_ids * seq_len, np.repeat(doc_starts, n_chunks)
            )
            chunk_offsets = np.append(
                np.repeat(offsets[:-1] - doc_starts * token_bytes, n_chunks)
                + chunk_starts * token_bytes,
                len(data),
            )
            slot = layout.permutation.forward(sequence_ids)
            chunks = pa.record_batch(
                {
                    "slot": slot,
                    "position": chunk_starts % seq_len,
                    "tokens": to_binary_array(data, chunk_offsets),
                }
            )
            yield chunks.filter((slot >= slots.start) & (slot < slots.stop))

    return stream.select("start", "tokens").mapInArrow(split_batches, _PIECES_SCHEMA)


def _write_shards(
    chunks: DataFrame, layout: ShardLayout, folder: Folder, n_shards: int
) -> DataFrame:
    """Write one shard per slot range and return its sequence metadata. Task retries are idempotent."""

    def write_shard(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = key[0].as_py()
        slots = np.array(layout.slots(shard, shard + 1))
        ids = np.full((len(slots), layout.sequence_length), layout.end_id, layout.dtype)
        n_tokens = np.zeros(len(slots), np.int64)
        for batch in batches:
            data, offsets = get_bytes_and_offsets(batch["tokens"])
            tokens = data.view(layout.dtype)
            bounds = pairwise((offsets // layout.token_bytes).tolist())
            rows = (batch["slot"].to_numpy() - slots[0]).tolist()
            for row, position, (start, end) in zip(
                rows, batch["position"].to_pylist(), bounds
            ):
                ids[row, position : position + end - start] = tokens[start:end]
                n_tokens[row] += end - start
        with folder.create(_shard_filename(shard)) as stream:
            stream.write(ids)
        locations = {
            "shard": np.full(len(slots), shard),
            "byte_offset": (slots - slots[0]) * layout.stride,
        }
        stats = {
            "n_tokens": n_tokens,
            "crc32": np.fromiter(map(zlib.crc32, ids), np.int64),
        }
        yield pa.record_batch(
            {"slot": slots, "sequence": layout.permutation.inverse(slots)}
            | locations
            | stats
        )

    with_shard = chunks.withColumn(
        "shard", F.expr(f"int(slot div {layout.sequences_per_shard})")
    )
    return (
        with_shard.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(write_shard, _SEQUENCES_SCHEMA)
    )


def write_training_order(
    docs: DataFrame,
    destination: str,
    key: str,
    end_id: int,
    token_bytes: int = 4,
    sequence_length: int = 2048,
    sequences_per_shard: int = 8192,
    waves: int = 2,
) -> DataFrame:
    """Write the token ``ids`` of ``docs`` (doc_id, ids) to a new folder and return the sequence metadata.

    Output is byte-identical for the same rows and ``key``, regardless of partitioning. Every row is written
    in full, even if its doc_id is null or duplicated. Null ``ids`` are treated as an empty list, leaving only
    the end token, and null elements are skipped. Other columns are ignored. Empty input produces no shards.

    Each task holds one shard in memory. Shards are written in ``waves`` passes. Each pass scans all
    tokens but shuffles only those of its own shards, so more passes use less disk space.
    """
    if min(sequence_length, sequences_per_shard, waves) < 1 or token_bytes not in (
        1,
        2,
        4,
    ):
        raise ValueError(
            "Lengths and waves must be positive, and a token has 1, 2 or 4 bytes."
        )
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, destination)
    with scratch_table(
        _assign_stream_bins(docs, token_bytes, end_id), "tokens"
    ) as binned:
        bins, token_counts = binned.groupBy("bin").agg(F.sum("n_tokens")).toArrow()
        bin_sizes = np.zeros(STREAM_BINS, np.int64)
        bin_sizes[bins.to_numpy()] = token_counts.to_numpy()
        layout = ShardLayout(
            int(bin_sizes.sum()),
            sequence_length,
            sequences_per_shard,
            token_bytes,
            end_id,
            key,
        )
        bin_starts = spark.createDataFrame(
            pa.table(
                {
                    "bin": bins,
                    "bin_start": lengths_to_offsets(bin_sizes)[bins.to_numpy()],
                }
            )
        )
        stream = binned.join(F.broadcast(bin_starts), "bin").withColumn(
            "start", F.col("bin_start") + F.col("offset")
        )

        stream.select("doc_id", "start", "n_tokens").write.parquet(
            f"{destination}/documents"
        )
        spark.createDataFrame([], _SEQUENCES_SCHEMA).limit(0).write.parquet(
            f"{destination}/sequences"
        )
        for first, end in pairwise(
            sorted({layout.n_shards * wave // waves for wave in range(waves + 1)})
        ):
            metadata = _write_shards(
                _split_at_sequence_boundaries(stream, layout, layout.slots(first, end)),
                layout,
                folder,
                end - first,
            )
            metadata.write.mode("append").parquet(f"{destination}/sequences")
    with folder.create(MANIFEST_FILE) as manifest:
        manifest.write(json.dumps(asdict(layout), indent=2).encode())
    return spark.read.schema(_SEQUENCES_SCHEMA).parquet(f"{destination}/sequences")


class TrainingShardReader:
    """Reader for a folder of training shards. Picklable, so data loader workers can use it without Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        with self._folder.open(MANIFEST_FILE) as manifest:
            self.layout = ShardLayout(**json.loads(manifest.read()))

    def sequences(self, first_slot: int = 0) -> Iterator[np.ndarray]:
        """Yield sequences in training order, starting at ``first_slot``. Only the first read needs a seek."""
        layout = self.layout
        first_shard, n_skipped = divmod(first_slot, layout.sequences_per_shard)
        for shard in range(first_shard, layout.n_shards):
            with self._folder.open(_shard_filename(shard)) as file:
                file.seek(
                    min(n_skipped * layout.stride, file.size())
                    if shard == first_shard
                    else 0
                )
                while sequence := file.read(layout.stride):
                    yield np.frombuffer(sequence, layout.dtype)
