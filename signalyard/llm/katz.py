"""Score texts with a Katz backoff model (Katz, 1987). See ``katz_training`` for training.

    P(w | h) = discounted count(h w) / count(h)    if h w was seen
             = weight(h) * P(w | h')               if not, where h' is h without its first word

The model is far too large to broadcast, so tokens are shuffled to its shards. Each step of the recursion
is one shuffle: a token is routed to the shard that would hold its n-gram. On a miss, the backoff weight
is applied and the n-gram, without its first word, is looked up in the table of the next lower order.

A shard may receive too many tokens, because the corpus is larger than the training corpus or repeats unseen
n-grams. Such a shard is replicated into salted buckets (``lane``), each serving a subset of the documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.llm.arrays import (
    KeyGroups,
    to_list_array,
    blocks,
    broadcast,
    run_start_mask,
    list_sums,
    hash_rows,
    lengths_to_offsets,
)
from signalyard.llm.ngram_tables import (
    NgramColumns,
    NgramShard,
    hash_contexts_and_ngrams,
)
from signalyard.llm.parcels import (
    PACKED_BATCH_SCHEMA,
    SHARD_ROWS,
    pack_by_shard,
    hash_to_shard,
    unpack_columns,
)
from signalyard.operators.bounded import hint_shuffle_join
from signalyard.workspace import materialize

# Fraction of documents sampled to estimate the load on each shard. Does not affect scores.
FORECAST_SHARE = 0.02

# Represents a null id in NumPy arrays.
_NULL_ID_SENTINEL = -(2**63)
# Packed batches of either pending lookups (id, words) or, if ``settled``, partial scores (id, sum of log probabilities).
_SHUFFLE_SCHEMA = f"{PACKED_BATCH_SCHEMA}, settled boolean"


class NgramLevel(NamedTuple):
    """The n-grams of one order: a table of packed batches bucketed by shard, and its ``BroadcastHead``."""

    table: DataFrame
    head: Broadcast


class _ShardBuckets(NamedTuple):
    """The salted buckets of one order's table. Shard ``s`` owns the buckets in ``range(firsts[s], firsts[s + 1])``."""

    head: Broadcast
    firsts: Broadcast

    def copies(self, table: DataFrame) -> DataFrame:
        """Replicate each shard's row once per bucket. Skips the shuffle if every shard has a single bucket."""
        offsets = self.firsts.value
        if offsets[-1] == len(offsets) - 1:
            return table
        bucket_mapping = pa.table(
            {
                "shard": np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)),
                "lane": np.arange(offsets[-1]),
            }
        )
        replicated = table.join(
            table.sparkSession.createDataFrame(bucket_mapping).hint("merge"), "shard"
        )
        return replicated.withColumn("shard", F.col("lane").cast("int")).drop("lane")

    def ask(self, ids: np.ndarray, ngrams: NgramColumns) -> tuple[np.ndarray, pa.Table]:
        """Return log probabilities from the broadcast head (0 on a miss) and packed lookup requests for the misses."""
        head, offsets = self.head.value, self.firsts.value
        contexts, keys = hash_contexts_and_ngrams(ngrams)
        probs = head.probabilities(head.fractions[keys])
        misses = np.flatnonzero(probs == 0)
        buckets = head.layout.home(contexts, keys)[misses]
        columns = [column[misses] for column in [ids, *ngrams]]
        if offsets[-1] > head.layout.shards:
            buckets = (
                offsets[buckets]
                + hash_rows(columns[:1]).view(np.int64) % np.diff(offsets)[buckets]
            )
        return np.log10(
            probs, out=np.zeros(len(probs)), where=probs > 0
        ), _with_settled_flag(pack_by_shard(buckets, columns), False)


def _with_settled_flag(parcels: pa.Table, settled: bool) -> pa.Table:
    return parcels.append_column(
        "settled", pa.array(np.full(parcels.num_rows, settled))
    )


def _pack_partial_scores(
    ids: np.ndarray, log_probs: np.ndarray, n_shards: int
) -> pa.Table:
    """Sum ``log_probs`` per id and pack the sums, hash-partitioned by id."""
    run_starts = np.flatnonzero(run_start_mask(ids))
    ids, groups = ids[run_starts], KeyGroups(ids[run_starts])
    ids = ids[groups.examples]
    sums = groups.sums(np.add.reduceat(log_probs, run_starts))
    return _with_settled_flag(
        pack_by_shard(hash_to_shard(hash_rows([ids]), n_shards), [ids, sums]), True
    )


def _step(
    head: Broadcast, lower: _ShardBuckets | None, n_id_shards: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-shard function for one backoff step. Unigrams back off to the unknown word, with probability 1."""

    def score_shard(messages: pa.Table, shard_table: pa.Table) -> pa.Table:
        shard = NgramShard(head.value, shard_table)
        ids, *ngrams = unpack_columns(
            messages.filter(pc.invert(messages["settled"])), 1 + head.value.order
        )
        contexts, keys = hash_contexts_and_ngrams(ngrams)
        factors = head.value.probabilities(shard.fractions(keys))
        unseen = np.flatnonzero(factors == 0)
        factors[unseen] = shard.backoffs(contexts[unseen])
        log_probs = np.log10(factors)
        backoff_requests = []
        if lower:
            lower_log_probs, requests = lower.ask(
                ids[unseen], [column[unseen] for column in ngrams[1:]]
            )
            log_probs[unseen] += lower_log_probs
            backoff_requests.append(requests)
        prev_ids, prev_log_probs = unpack_columns(
            messages.filter(messages["settled"]), 2
        )
        partial_scores = _pack_partial_scores(
            np.append(ids, prev_ids),
            np.append(log_probs, prev_log_probs.view(float)),
            n_id_shards,
        )
        return pa.concat_tables([partial_scores, *backoff_requests])

    return score_shard


def _sum_scores_by_doc(parcels: pa.Table) -> pa.Table:
    ids, log_probs = unpack_columns(parcels, 2)
    groups = KeyGroups(ids)
    ids = ids[groups.examples].view(np.int64)
    return pa.table(
        {
            "doc_id": pa.array(ids, mask=ids == _NULL_ID_SENTINEL),
            "score": groups.sums(log_probs.view(float)),
        }
    )


@dataclass(frozen=True)
class KatzModel:
    """A Katz backoff n-gram model of order ``len(levels)``.

    Both scoring methods take ``docs`` (doc_id, text), never truncate texts, and return one row per id.
    A null or empty text has only the end-of-text token. Rows with the same id, including null, are treated
    as one document and their results are summed. Other columns are ignored; empty input gives empty output.
    """

    codebook: Broadcast
    levels: list[NgramLevel]
    shards: int

    def _lanes(self, docs: DataFrame) -> list[_ShardBuckets]:
        """Allocate enough buckets for each order that none is likely to receive more than ``2 * SHARD_ROWS`` rows."""
        codebook = self.codebook
        heads = [level.head for level in self.levels]
        n_shards = self.shards

        def count_shard_lookups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                ngrams = codebook.value.ngrams(block["text"], len(heads))[1]
                for head in (head.value for head in heads):
                    contexts, keys = hash_contexts_and_ngrams(ngrams[-head.order :])
                    target_shards = head.layout.home(contexts, keys)[
                        head.fractions[keys][:, 0] == 0
                    ]
                    shard_ids, counts = np.unique(
                        target_shards.astype(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {"place": (head.order - 1) * n_shards + shard_ids, "n": counts}
                    )

        shard_loads = (
            docs.select("text")
            .sample(FORECAST_SHARE, seed=0)
            .mapInArrow(count_shard_lookups, "place long, n long")
        )
        flat_indices, required_buckets = (
            shard_loads.groupBy("place")
            .agg(F.ceil(F.sum("n") / FORECAST_SHARE / (2 * SHARD_ROWS)))
            .toArrow()
        )
        bucket_counts = np.ones((len(heads), n_shards), np.int64)
        bucket_counts.flat[flat_indices.to_numpy()] = required_buckets.to_numpy()
        return [
            _ShardBuckets(
                head, broadcast(docs.sparkSession, lengths_to_offsets(level_counts))
            )
            for head, level_counts in zip(heads, bucket_counts)
        ]

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, score), where score is the log10 probability of the text and is always finite."""
        buckets = self._lanes(docs)
        codebook = self.codebook
        top_buckets = buckets[-1]
        order = len(buckets)
        n_id_shards = int(buckets[-1].firsts.value[-1])

        def emit_initial_lookups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                n_tokens, ngrams = codebook.value.ngrams(block["text"], order)
                ids = np.repeat(
                    block["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy(), n_tokens
                )
                log_probs, requests = top_buckets.ask(ids, ngrams)
                yield from pa.concat_tables(
                    [_pack_partial_scores(ids, log_probs, n_id_shards), requests]
                ).to_batches()

        messages = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            emit_initial_lookups, _SHUFFLE_SCHEMA
        )
        for level, level_buckets, lower in reversed(
            list(zip(self.levels, buckets, [None, *buckets]))
        ):
            cogrouped = messages.groupBy("shard").cogroup(
                level_buckets.copies(level.table).groupBy("shard")
            )
            messages = cogrouped.applyInArrow(
                _step(level.head, lower, n_id_shards), _SHUFFLE_SCHEMA
            )
        return messages.groupBy("shard").applyInArrow(
            _sum_scores_by_doc, "doc_id long, score double"
        )

    def _token_counts(self) -> DataFrame:
        """Return the hash ``code`` and the training ``count`` of each distinct token."""

        def unpack_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    [column.view(np.int64) for column in unpack_columns(batch, 2)],
                    ["code", "count"],
                )

        return self.levels[0].table.mapInArrow(unpack_counts, "code long, count long")

    def add_one_scores(self, docs: DataFrame) -> DataFrame:
        """Return an add-one smoothed unigram baseline: doc_id, n_tokens, n_known, train_tokens and base_score."""
        codebook = self.codebook
        token_counts = self._token_counts()
        vocab_size, n_train_tokens = token_counts.agg(
            F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
        ).first()

        def score_frequent_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                n_tokens, (codes,) = codebook.value.ngrams(block["text"], 1)
                counts = codebook.value.counts[
                    np.where(codes < len(codebook.value.counts), codes, 0)
                ]
                n_known = list_sums((counts > 0).astype(np.int64), n_tokens)
                rare_codes = to_list_array(
                    codes[counts == 0].view(np.int64), n_tokens - n_known
                )
                columns = [
                    block["doc_id"],
                    n_tokens,
                    n_known,
                    list_sums(np.log10(counts + 1), n_tokens),
                    rare_codes,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "n_tokens", "n_known", "logs", "rest"]
                )

        texts = docs.select(F.col("doc_id").cast("long"), "text")
        schema = (
            "doc_id long, n_tokens long, n_known long, logs double, rest array<long>"
        )
        frequent_scores = materialize(texts.mapInArrow(score_frequent_tokens, schema))
        rare_counts = frequent_scores.select(
            "doc_id", F.explode("rest").alias("code")
        ).join(hint_shuffle_join(token_counts), "code")
        partial_scores = frequent_scores.drop("rest").union(
            rare_counts.select(
                "doc_id", F.lit(0), F.lit(1), F.log10(F.col("count") + 1)
            )
        )
        return partial_scores.groupBy("doc_id").agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            F.lit(n_train_tokens).cast("long").alias("train_tokens"),
            (
                F.sum("logs")
                - F.sum("n_tokens") * math.log10(n_train_tokens + vocab_size + 1)
            ).alias("base_score"),
        )
