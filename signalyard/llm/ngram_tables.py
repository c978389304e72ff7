"""Executor-side encoding, partitioning and lookup of the n-grams in a backoff model.

A batch of n-grams is a list of word code columns, with the predicted word last. The preceding words are
the n-gram's *context*. N-grams and contexts are keyed by 64-bit hashes of their codes.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from signalyard.llm.arrays import (
    VectorizedHashTable,
    run_start_mask,
    hash_rows,
    pad_lists,
    ranges,
    hash_words,
)
from signalyard.llm.parcels import hash_to_shard, unpack_columns

NgramColumns = list[np.ndarray]

START, END, FIRST_WORD = 0, 1, 2
# Counts above this are considered reliable and are not discounted (Katz, 1987).
MAX_DISCOUNTED_COUNT = 5


class Codebook(NamedTuple):
    """Dictionary encoding of the most frequent words, to improve n-gram compression. Other words keep their hash."""

    short_codes: VectorizedHashTable
    counts: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, counts: np.ndarray) -> Codebook:
        """Build a codebook from word hash codes and counts. The resulting ``counts`` field is indexed by short code."""
        sort_idx = np.lexsort((codes, -counts))
        sort_idx = sort_idx[codes[sort_idx] != END]
        short_codes = np.arange(FIRST_WORD, FIRST_WORD + len(sort_idx), dtype=np.uint64)
        return cls(
            VectorizedHashTable(codes[sort_idx], short_codes),
            np.concatenate([[0, counts[codes == END].sum()], counts[sort_idx]]),
        )

    def shortened(self, codes: np.ndarray) -> np.ndarray:
        """Return each word's short code, falling back to its hash code."""
        short_codes = self.short_codes[codes]
        return np.where(short_codes > 0, short_codes, codes.view(np.uint64))

    def ngrams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, NgramColumns]:
        """Return each text's token count, including the end token, and the n-gram ending at each token."""
        n_words, hashes = hash_words(texts)
        padded, starts = pad_lists(
            self.shortened(hashes | np.uint64(1 << 63)), n_words, order - 1, 1
        )
        padded[starts + order - 1 + n_words] = END
        ngram_starts = ranges(starts, n_words + 1)
        return n_words + 1, [padded[offset:][ngram_starts] for offset in range(order)]


def hash_contexts_and_ngrams(ngrams: NgramColumns) -> tuple[np.ndarray, np.ndarray]:
    """Return the context hashes and n-gram hashes. An n-gram has the same hash when used as a context."""
    contexts = hash_rows(ngrams[:-1], len(ngrams[-1]))
    return contexts, hash_rows(ngrams[-1:], seeds=contexts)


def good_turing_discounts(counts_of_counts: dict[int, int]) -> np.ndarray:
    """Return the discount factor for each count up to ``MAX_DISCOUNTED_COUNT``, followed by 1 for all higher counts.

    Irregular counts of counts can produce factors outside (0, 1]; these are replaced with 1.
    """
    n = np.array(
        [counts_of_counts.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)],
        float,
    )
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_correction = (MAX_DISCOUNTED_COUNT + 1) * n[-1] / n[1]
        factors = (
            (counts + 1) * n[counts + 1] / (counts * n[counts]) - cutoff_correction
        ) / (1 - cutoff_correction)
    return np.concatenate(
        [[1], np.where((factors > 0) & (factors <= 1), factors, 1), [1]]
    )


def compute_context_weights(
    totals: np.ndarray, leftover_counts: np.ndarray, lower_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the denominators and backoff weights that normalize each context's probabilities to sum to 1.

    ``leftover_counts`` is the amount discounted from a context's counts, and ``lower_mass`` is the probability
    the lower-order model assigns to the words seen after it. If nothing was discounted, a pseudocount of 1
    is added and reserved for backoff so that no text has zero probability.
    """
    pseudocount = leftover_counts < 1e-9
    return totals + pseudocount, (leftover_counts + pseudocount) / (
        totals + pseudocount
    ) / np.maximum(1 - lower_mass, np.finfo(float).eps)


class NgramPartitioner(NamedTuple):
    """Partitions one order's n-grams by context hash, or by n-gram hash for skewed contexts too large for one shard."""

    shards: int
    is_split: VectorizedHashTable

    @classmethod
    def splitting(cls, contexts: np.ndarray, n_shards: int) -> NgramPartitioner:
        return cls(
            n_shards, VectorizedHashTable(contexts, np.ones(len(contexts), bool))
        )

    def home(self, contexts: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return hash_to_shard(
            np.where(self.is_split[contexts], keys, contexts), self.shards
        )


@dataclass(frozen=True)
class BroadcastHead:
    """The broadcast part of one order's table: hot n-grams and contexts that would otherwise skew lookups.

    The *fraction* of an n-gram is the pair (count, context denominator), or (0, 0) if the n-gram is unseen.
    """

    order: int
    layout: NgramPartitioner
    discounts: np.ndarray
    fractions: VectorizedHashTable
    split_backoffs: VectorizedHashTable

    def probabilities(self, fractions: np.ndarray) -> np.ndarray:
        """Convert (count, denominator) pairs to discounted probabilities."""
        return apply_discounts(fractions[:, 0], self.discounts) / np.maximum(
            fractions[:, 1], 1
        )

    def route(self, ngrams: NgramColumns, salt_hashes: np.ndarray) -> np.ndarray:
        """Return the shard to query for each n-gram. Those in the head are spread across shards by ``salt_hashes``."""
        contexts, keys = hash_contexts_and_ngrams(ngrams)
        salted_shards = hash_to_shard(salt_hashes, self.layout.shards)
        return np.where(
            self.fractions[keys][:, 0] > 0,
            salted_shards,
            self.layout.home(contexts, keys),
        )


def apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Return the counts after Good-Turing discounting."""
    return counts * discounts[np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]


class NgramShard:
    """One shard of an n-gram table, with columns for the words, count, context denominator and backoff weight."""

    def __init__(self, head: BroadcastHead, packed: pa.Table):
        *ngrams, counts, totals, backoffs = unpack_columns(packed, head.order + 3)
        self._contexts, keys = hash_contexts_and_ngrams(ngrams)
        self._head = head
        self._backoffs = backoffs.view(float)
        self._fractions = VectorizedHashTable(
            keys, np.column_stack([counts, totals]).view(np.int64)
        )

    def fractions(self, keys: np.ndarray) -> np.ndarray:
        """Look up each n-gram's (count, denominator) pair in this shard, falling back to the broadcast head."""
        fractions = self._fractions[keys]
        missing = np.flatnonzero(fractions[:, 0] == 0)
        fractions[missing] = self._head.fractions[keys[missing]]
        return fractions

    def backoffs(self, contexts: np.ndarray) -> np.ndarray:
        """Return each context's backoff weight, or 1 for unseen contexts."""
        context_starts = np.flatnonzero(run_start_mask(self._contexts))
        split_backoffs = self._head.split_backoffs[contexts]
        return np.where(
            split_backoffs > 0,
            split_backoffs,
            VectorizedHashTable(
                self._contexts[context_starts],
                self._backoffs[context_starts],
                default=1,
            )[contexts],
        )
