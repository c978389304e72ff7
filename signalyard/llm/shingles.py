"""Build shingle (word n-gram) sets and find the n-grams shared between documents.

An n-gram is identified by its 64-bit hash, and a set by its size and its *digest*, the sum of its hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.arrays import (
    KeyGroups,
    VectorizedHashTable,
    blocks,
    broadcast,
    run_start_mask,
    list_sums,
    hash_rows,
    lengths_to_offsets,
    pad_lists,
    ranges,
    hash_words,
)
from signalyard.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    group_by_shard,
    pack_by_shard,
    hash_to_shard,
    unpack_columns,
)
from signalyard.workspace import materialize

# An n-gram is common (a hot key) if it has at least 1/16 of an average shard's postings and a millionth of the total.
_COMMON_PER_SHARD, _MAX_COMMON = 16, 1_000_000
# A block reports an n-gram as a hot key candidate if at least this many of its distinct sets contain it.
_MIN_REPORTED_COUNT = 4


class ShingleSets(NamedTuple):
    """Shingle sets for a batch of texts: sizes, digests and the flattened n-gram hashes, sorted within each set."""

    sizes: np.ndarray
    digests: np.ndarray
    grams: np.ndarray

    def smallest(self) -> np.ndarray:
        """Return the minimum hash of each set, reinterpreted as a signed integer, or 0 for an empty set."""
        return np.append(self.grams.view(np.int64), 0)[
            np.where(self.sizes > 0, lengths_to_offsets(self.sizes)[:-1], -1)
        ]

    def distinct(self) -> ShingleSets:
        """Deduplicate the sets by digest and size."""
        keep_mask = np.zeros(len(self.sizes), bool)
        keep_mask[KeyGroups(hash_rows([self.digests, self.sizes])).examples] = True
        return self._make(
            [
                self.sizes[keep_mask],
                self.digests[keep_mask],
                self.grams[np.repeat(keep_mask, self.sizes)],
            ]
        )


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Build each text's set of ``width``-word shingles. A shorter text has one shingle, or none if it has no words."""
    n_words, hashes = hash_words(texts)
    padded, starts = pad_lists(hashes, n_words, 0, width - 1)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    n_windows = max(len(padded) - width + 1, 0)
    grams = hash_rows([padded[i : i + n_windows] for i in range(width)])[
        ranges(starts, n_shingles)
    ]

    offsets = lengths_to_offsets(n_shingles)
    for start, end in zip(offsets, offsets[1:]):
        grams[start:end].sort()
    is_first = run_start_mask(grams)
    is_first[offsets[:-1][n_shingles > 0]] = True
    sizes = list_sums(is_first.astype(np.int64), n_shingles)
    grams = grams[is_first]
    return ShingleSets(sizes, list_sums(grams, sizes).view(np.int64), grams)


class ShingleStats:
    """First-pass statistics for ``docs``: each document's set size and digest, and estimated frequent n-gram counts."""

    def __init__(self, docs: DataFrame, width: int):
        def compute_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                sets = build_shingle_sets(block["text"], width)
                grams, counts = np.unique(
                    sets.distinct().grams.view(np.int64), return_counts=True
                )
                grams = grams[counts >= _MIN_REPORTED_COUNT]
                counts = counts[counts >= _MIN_REPORTED_COUNT]
                names = ["is_set", "doc_id", "hash", "count"]
                null_ids = pa.nulls(len(grams), pa.int64())
                yield pa.record_batch(
                    [
                        np.ones(block.num_rows, bool),
                        block["doc_id"],
                        sets.digests,
                        sets.sizes,
                    ],
                    names,
                )
                yield pa.record_batch(
                    [np.zeros(len(grams), bool), null_ids, grams, counts], names
                )

        self._texts = docs.select(F.col("doc_id").cast("long"), "text")
        self._width = width
        stats = materialize(
            self._texts.mapInArrow(
                compute_stats, "is_set boolean, doc_id long, hash long, count long"
            )
        )
        self._frequent = (
            stats.filter("not is_set")
            .groupBy("hash")
            .agg(F.sum("count").alias("n_sets"))
        )
        self.members = (
            stats.filter("is_set").drop("is_set").toDF("doc_id", "digest", "size")
        )
        self.n_postings = self.members.agg(F.sum("size")).first()[0] or 0

    def shared_postings(self, n_shards: int) -> DataFrame:
        """Return packed (digest, size, n-gram, frequency) postings for n-grams in two or more sets, sharded by set.

        Postings are partitioned by n-gram hash for counting. Common n-grams would cause skew, so they are
        spread across all shards by set digest and use the frequency estimated in the first pass.
        """
        min_common_count = self.n_postings / min(
            _COMMON_PER_SHARD * n_shards, _MAX_COMMON
        )
        common_table = self._frequent.filter(
            F.col("n_sets") >= min_common_count
        ).toArrow()
        common_counts = broadcast(
            self._texts.sparkSession,
            VectorizedHashTable(*(column.to_numpy() for column in common_table)),
        )
        width = self._width

        def emit_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                sizes, digests, grams = build_shingle_sets(
                    block["text"], width
                ).distinct()
                digests = np.repeat(digests, sizes)
                sizes = np.repeat(sizes, sizes)
                shard_keys = np.where(
                    common_counts.value[grams] > 0, digests.view(np.uint64), grams
                )
                yield from pack_by_shard(
                    hash_to_shard(shard_keys, n_shards), [digests, sizes, grams]
                ).to_batches()

        def filter_shared(packed_batches: pa.Table) -> pa.Table:
            columns = unpack_columns(packed_batches, 3)
            columns = _with_frequencies(columns, common_counts.value)[:3]
            # Identical sets in different blocks emit duplicate postings, so deduplicate and recount.
            unique_indices = np.sort(KeyGroups(hash_rows(columns)).examples)
            columns = _with_frequencies(
                [column[unique_indices] for column in columns], common_counts.value
            )
            return pack_by_shard(hash_to_shard(columns[0], n_shards), columns)

        postings = self._texts.select("text").mapInArrow(
            emit_postings, PACKED_BATCH_SCHEMA
        )
        return group_by_shard(postings, n_shards).applyInArrow(
            filter_shared, PACKED_BATCH_SCHEMA
        )


def _with_frequencies(
    postings: list[np.ndarray], common_counts: VectorizedHashTable
) -> list[np.ndarray]:
    """Keep the postings whose n-gram (the last column) occurs more than once, and append a frequency column."""
    groups = KeyGroups(postings[-1])
    estimates = common_counts[postings[-1]]
    frequencies = np.where(estimates > 0, estimates, groups.spread(groups.sizes))
    shared_indices = np.flatnonzero(frequencies > 1)
    return [column[shared_indices] for column in [*postings, frequencies]]
