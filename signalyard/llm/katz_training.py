"""Train a Katz backoff model on all n-grams of a corpus, one order at a time.

For each order, Spark runs these steps:

1. Count n-grams per block of text and shuffle them to the lower-order shard that holds their suffix.
2. Sum the partial counts, look up the suffix's count and denominator, and repartition by context.
3. Compute the Good-Turing discounts from the counts of counts across all shards.
4. Compute the backoff weight that redistributes exactly the discounted mass of each context, and write
   the shards as a bucketed table so that later lookups can read it without a shuffle.

No n-grams are pruned. Only bounded results are collected to the driver: counts of counts and each table's head.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.arrays import (
    KeyGroups,
    VectorizedHashTable,
    to_list_array,
    blocks,
    broadcast,
    run_start_mask,
    hash_rows,
)
from signalyard.llm.columns import total_text_bytes
from signalyard.llm.katz import KatzModel, NgramLevel
from signalyard.llm.katz_storage import save_heads, write_table
from signalyard.llm.ngram_tables import (
    MAX_DISCOUNTED_COUNT,
    START,
    Codebook,
    NgramColumns,
    BroadcastHead,
    NgramPartitioner,
    NgramShard,
    compute_context_weights,
    apply_discounts,
    good_turing_discounts,
    hash_contexts_and_ngrams,
)
from signalyard.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    group_by_shard,
    pack_by_shard,
    pack_rows,
    choose_shard_count,
    unpack_columns,
    append_packed_columns,
)
from signalyard.storage import qualify_path
from signalyard.workspace import new_scratch_path, scratch_table

# Conservative estimate, used only to size shards.
_BYTES_PER_TOKEN = 6
# Number of most frequent contexts to split, per shard. This limits skew: any other context is under 1/16 of a shard.
_SPLIT_CONTEXTS_PER_SHARD = 16
_HEAD_NGRAMS_PER_SHARD = 256

_COUNT_STATS_TYPE = "struct<context: long, count: long, n: long, lower_mass: double>"
_FREQUENT_NGRAM_TYPE = "struct<key: long, last_word: long, count: long, total: long>"


class _FrequentNgrams(NamedTuple):
    """The most frequent n-grams of one order, sorted by descending count."""

    keys: np.ndarray
    last_words: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    @property
    def fractions(self) -> np.ndarray:
        return np.column_stack([self.counts, self.totals])


def _merged(
    ngrams: NgramColumns, counts: np.ndarray | None
) -> tuple[NgramColumns, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, their total counts and keys, sorted by last context word for better compression."""
    keys = hash_rows(ngrams)
    groups = KeyGroups(keys, by=ngrams[-2] if len(ngrams) > 1 else None)
    totals = groups.sizes if counts is None else groups.sums(counts)
    return [column[groups.examples] for column in ngrams], totals, keys[groups.examples]


def _count_ngrams(
    texts: DataFrame,
    order: int,
    codebook: Broadcast,
    partitioner: Broadcast,
    lower_level: NgramLevel | None,
) -> DataFrame:
    """Return packed batches of (words, count, suffix fraction), sharded by ``partitioner``. Unigrams have no suffix."""
    lower_head = lower_level and lower_level.head

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            ngrams, counts, keys = _merged(
                codebook.value.ngrams(block["text"], order)[1], None
            )
            if lower_head:
                yield from pack_by_shard(
                    lower_head.value.route(ngrams[1:], keys), [*ngrams, counts]
                ).to_batches()
            else:
                yield from pack_by_shard(
                    partitioner.value.home(*hash_contexts_and_ngrams(ngrams)),
                    [*ngrams, counts],
                ).to_batches()

    def join_suffix_fractions(packed: pa.Table, lower_shard: pa.Table) -> pa.Table:
        *ngrams, counts = unpack_columns(packed, order + 1)
        ngrams, counts, keys = _merged(ngrams, counts)
        fractions = NgramShard(lower_head.value, lower_shard).fractions(
            hash_rows(ngrams[1:])
        )
        return pack_by_shard(
            partitioner.value.home(hash_rows(ngrams[:-1]), keys),
            [*ngrams, counts, *fractions.T],
        )

    partial_counts = texts.mapInArrow(count_partition, PACKED_BATCH_SCHEMA)
    if not lower_level:
        return partial_counts
    return (
        partial_counts.groupBy("shard")
        .cogroup(lower_level.table.groupBy("shard"))
        .applyInArrow(join_suffix_fractions, PACKED_BATCH_SCHEMA)
    )


def _append_list_column(row: pa.Table, name: str, items: pa.Table) -> pa.Table:
    structs = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in items], items.column_names
    )
    return row.append_column(name, to_list_array(structs, np.array([len(structs)])))


def _group_by_context(
    packed_df: DataFrame,
    order: int,
    partitioner: Broadcast,
    lower_head: Broadcast | None,
) -> DataFrame:
    """Return one row per shard: n-grams grouped by context, each context's lower-order mass, and count statistics.

    The statistics (``tallies``) are keyed by context only for split contexts, which span several shards.
    All other contexts are aggregated under context 0.
    """

    def aggregate_shard(key: tuple, packed: pa.Table) -> pa.Table:
        if lower_head:
            *ngrams, counts, suffix_counts, totals = (
                column.view(np.int64) for column in unpack_columns(packed, order + 3)
            )
            lower_probs = lower_head.value.probabilities(
                np.column_stack([suffix_counts, totals])
            )
        else:  # Unigrams skip the suffix join, so their partial counts still need summing
            words, counts = unpack_columns(packed, 2)
            ngrams, counts, _ = _merged([words], counts.view(np.int64))
            lower_probs = np.zeros(len(counts))
        contexts = hash_rows(ngrams[:-1], len(counts))
        # Contexts ending in the same word have similar weights, so storing them together improves compression.
        groups = KeyGroups(contexts, by=ngrams[-2] if lower_head else None)
        row = pack_rows(
            key[0].as_py(), [column[groups.order] for column in [*ngrams, counts]]
        )
        row = row.append_column(
            "lower_masses", pa.array([groups.sums(lower_probs).tobytes()])
        )

        context_keys = np.where(
            partitioner.value.is_split[contexts], contexts.view(np.int64), 0
        )
        grouped = pa.table(
            {"context": context_keys, "count": counts, "lower": lower_probs}
        ).group_by(["context", "count"], False)
        count_stats = grouped.aggregate([([], "count_all"), ("lower", "sum")])
        return _append_list_column(
            row,
            "tallies",
            count_stats.rename_columns({"count_all": "n", "lower_sum": "lower_mass"}),
        )

    schema = f"{PACKED_BATCH_SCHEMA}, lower_masses binary, tallies array<{_COUNT_STATS_TYPE}>"
    return group_by_shard(packed_df, partitioner.value.shards).applyInArrow(
        aggregate_shard, schema
    )


def _compute_split_context_weights(
    count_stats: DataFrame, discounts: np.ndarray
) -> tuple[VectorizedHashTable, ...]:
    """Compute the denominators and backoff weights of split contexts from their count statistics across all shards."""
    occurrences = F.col("count") * F.col("n")
    discount = F.get(
        F.lit(discounts.tolist()),
        F.least("count", F.lit(MAX_DISCOUNTED_COUNT + 1)).cast("int"),
    )
    by_context = count_stats.filter("context != 0").groupBy("context")
    sums = by_context.agg(
        F.sum(occurrences), F.sum(occurrences * (1 - discount)), F.sum("lower_mass")
    ).toArrow()
    contexts, totals, leftover_counts, lower_mass = (
        column.to_numpy() for column in sums
    )
    return tuple(
        VectorizedHashTable(contexts, values)
        for values in compute_context_weights(totals, leftover_counts, lower_mass)
    )


def _add_context_weights(
    counts_df: DataFrame,
    order: int,
    discounts: np.ndarray,
    split_weights: Broadcast,
    min_frequent_count: int,
) -> DataFrame:
    """Add each context's denominator and backoff weight to the shards, and list each shard's ``frequent`` n-grams."""

    def add_shard_weights(row: pa.Table) -> pa.Table:
        *ngrams, counts = (
            column.view(np.int64) for column in unpack_columns(row, order + 1)
        )
        contexts = hash_rows(ngrams[:-1], len(counts))
        starts = np.flatnonzero(run_start_mask(contexts))
        discounted = apply_discounts(counts, discounts)
        lower_masses = np.frombuffer(row["lower_masses"][0].as_buffer())
        local_weights = compute_context_weights(
            np.add.reduceat(counts, starts),
            np.add.reduceat(counts - discounted, starts),
            lower_masses,
        )
        global_weights = [values[contexts[starts]] for values in split_weights.value]
        sizes = np.diff(starts, append=len(counts))
        totals, backoffs = (
            np.repeat(np.where(global_values > 0, global_values, local_values), sizes)
            for global_values, local_values in zip(global_weights, local_weights)
        )

        frequent_idx = np.flatnonzero(counts >= min_frequent_count)
        keys = hash_rows([column[frequent_idx] for column in ngrams]).view(np.int64)
        frequent = {
            "key": keys,
            "last_word": ngrams[-1][frequent_idx],
            "count": counts[frequent_idx],
            "total": totals[frequent_idx],
        }
        return _append_list_column(
            append_packed_columns(row, [totals, backoffs]),
            "frequent",
            pa.table(frequent),
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield from add_shard_weights(pa.table(batch.slice(i, 1))).to_batches()

    return counts_df.drop("tallies").mapInArrow(
        process_partition,
        f"{PACKED_BATCH_SCHEMA}, frequent array<{_FREQUENT_NGRAM_TYPE}>",
    )


def _find_count_threshold(counts_of_counts: dict[int, int], max_ngrams: int) -> int:
    """Return the lowest count threshold that selects at most ``max_ngrams`` n-grams."""
    for count in sorted(counts_of_counts, reverse=True):
        max_ngrams -= counts_of_counts[count]
        if max_ngrams < 0:
            return count + 1
    return 1


def _build_level(
    shards_df: DataFrame,
    order: int,
    partitioner: Broadcast,
    n_frequent: int,
    folder: str,
) -> tuple[DataFrame, BroadcastHead, _FrequentNgrams]:
    """Compute the discounts and backoff weights for one n-gram order and write its table."""
    with scratch_table(shards_df, "ngram-counts") as counts_df:
        count_stats = counts_df.select(F.inline("tallies"))
        counts_of_counts = dict(
            count_stats.groupBy("count").agg(F.sum("n")).collect()
        )  # At most sqrt(2 * tokens) rows
        discounts = good_turing_discounts(counts_of_counts)
        split_weights = _compute_split_context_weights(count_stats, discounts)
        min_frequent_count = _find_count_threshold(counts_of_counts, n_frequent)
        weighted_df = _add_context_weights(
            counts_df,
            order,
            discounts,
            broadcast(shards_df.sparkSession, split_weights),
            min_frequent_count,
        )
        table = write_table(weighted_df, partitioner.value.shards, folder, order)
    frequent_table = (
        table.select(F.inline("frequent"))
        .toArrow()
        .sort_by([("count", "descending"), ("key", "ascending")])
    )
    frequent = _FrequentNgrams(*(column.to_numpy() for column in frequent_table))
    head = BroadcastHead(
        order,
        partitioner.value,
        discounts,
        VectorizedHashTable(frequent.keys, frequent.fractions),
        split_weights[1],
    )
    return table.drop("frequent"), head, frequent


def train_katz_model(
    docs: DataFrame, order: int = 3, folder: str | None = None, max_head: int = 900_000
) -> KatzModel:
    """Train an ``order``-gram model on the full ``text`` of every row in ``docs``.

    Each text is tokenized into words, with A to Z lowercased, followed by an end token. Null is treated
    as empty text. Duplicate rows are counted each time, and other columns are ignored. The mass discounted
    from unigrams is the probability of an unknown word, so empty input gives every text probability 1.

    Tables are written to the new ``folder``, which ``load_katz_model`` can reload, or by default to the shared
    scratch folder. At most ``max_head`` entries per table are broadcast; this limit does not affect results.
    """
    if order < 1:
        raise ValueError("order must be positive.")
    spark = docs.sparkSession
    texts = docs.select("text")
    output_path = qualify_path(spark, folder or new_scratch_path(spark, "katz"))
    n_shards = choose_shard_count(spark, total_text_bytes(texts) // _BYTES_PER_TOKEN)
    split_contexts = np.empty(0, np.int64)
    codebook = broadcast(spark, Codebook.of(split_contexts, split_contexts))
    levels: list[NgramLevel] = []
    for n in range(1, order + 1):
        start_context = hash_rows([np.array([START])] * (n - 1), 1).view(np.int64)
        split_contexts = np.append(split_contexts, start_context)
        partitioner = broadcast(
            spark, NgramPartitioner.splitting(split_contexts, n_shards)
        )
        lower_level = levels[-1] if levels else None
        counts_df = _group_by_context(
            _count_ngrams(texts, n, codebook, partitioner, lower_level),
            n,
            partitioner,
            lower_level and lower_level.head,
        )
        n_frequent = (
            max_head if n == 1 else min(max_head, _HEAD_NGRAMS_PER_SHARD * n_shards)
        )
        table, head, frequent = _build_level(
            counts_df, n, partitioner, n_frequent, output_path
        )
        keys = frequent.keys
        if (
            n == 1
        ):  # Frequent words use short codes from here on; only the head is rekeyed, not the unigram table
            codebook = broadcast(
                spark, Codebook.of(frequent.last_words, frequent.counts)
            )
            keys = hash_rows([codebook.value.shortened(frequent.last_words)]).view(
                np.int64
            )
            head = replace(
                head, fractions=VectorizedHashTable(keys, frequent.fractions)
            )
        levels.append(NgramLevel(table, broadcast(spark, head)))
        split_contexts = keys[: _SPLIT_CONTEXTS_PER_SHARD * n_shards]
    model = KatzModel(codebook, levels, n_shards)
    if folder:
        save_heads(spark, model, output_path)
    return model
