"""Byte-level BPE encoding and decoding that produces the same token ids as standard rank-based merging.

The encoder backtracks instead of applying merges. A token sequence is the BPE encoding of its bytes if
and only if every adjacent pair is *compatible*, meaning that the pair's bytes encode to that same pair.
The encoder takes the longest token that an Aho-Corasick automaton matches at the current position, tries
progressively shorter ones until one is compatible with the previous token, and backtracks if none is.
A position is never retried after backtracking from it, so the running time is linear in the text length.
"""

from __future__ import annotations

from array import array
from functools import cached_property

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.arrays import (
    to_binary_array,
    broadcast,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from signalyard.llm.tokens import SPLIT_PATTERN, WordEncoder, token_ids, tokens_by_id

# Number of slots in each worker's cache of token pair compatibility.
_MEMO_PAIRS = 600_000


class BacktrackingTokenizer:
    """Encodes one pre-tokenized piece of text, passed as its bytes decoded as Latin-1."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._size = max(ranks.values()) + 1
        self._length = [0] * self._size
        self._shorter: list[int | None] = [None] * self._size
        self._halves: dict[int, tuple[int, int]] = {}
        self._merged: dict[tuple[int, int], int] = {}
        # Direct-mapped cache: each slot holds the key of the latest pair mapped to it, negated if incompatible.
        self._compatible = array("q", [0]) * _MEMO_PAIRS
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)

        reachable = self._find_merges()
        for token, rank in reachable.items():
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            self._length[rank] = len(token)
            self._shorter[rank] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable), None
            )
            self._automaton.add_word(token, rank)
        self._automaton.make_automaton()

    def _find_merges(self) -> dict[str, int]:
        """Record the pair that each token is merged from, and return the tokens reachable by merging."""
        reachable = {
            token: rank for token, rank in self._ranks.items() if len(token) == 1
        }
        for token, rank in sorted(self._ranks.items(), key=lambda item: item[1]):
            for split_index in range(1, len(token)):
                pair = reachable.get(token[:split_index]), reachable.get(
                    token[split_index:]
                )
                if None not in pair and self._stay_apart(*pair):
                    self._halves[rank], self._merged[pair], reachable[token] = (
                        pair,
                        rank,
                        rank,
                    )
                    break
        return reachable

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two adjacent tokens are compatible.

        Undoes their merges in reverse order, checking for a merge across the token boundary that would
        take priority. Merges of equal rank are applied left to right.
        """
        rank_limit = self._size
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left in self._halves and (left > right or right not in self._halves):
                rank_limit, left = left, self._halves[left][1]
            elif right in self._halves:
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def encode(self, piece: str) -> list[int]:
        """Return the token ids of a non-empty piece."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        token_lengths = self._length
        next_prefix = self._shorter
        pair_cache = self._compatible
        vocab_size = self._size

        # Matches are ordered by end position, so the longest one per start is kept. Backtracking removes dead ends.
        longest_match = {
            last + 1 - token_lengths[token]: token
            for last, token in self._automaton.iter(piece)
        }
        piece_length = len(piece)
        longest_match[piece_length] = None
        tokens, position, token = [], 0, longest_match[0]
        while position < piece_length:
            if token is None:
                del longest_match[position]
                position -= token_lengths[tokens[-1]]
                token = next_prefix[tokens.pop()]
                continue
            end = position + token_lengths[token]
            is_valid = end in longest_match
            if is_valid and tokens:
                pair_key = tokens[-1] * vocab_size + token + 1
                cached = pair_cache[pair_key % _MEMO_PAIRS]
                if cached != pair_key and cached != -pair_key:
                    cached = pair_cache[pair_key % _MEMO_PAIRS] = (
                        pair_key if self._stay_apart(tokens[-1], token) else -pair_key
                    )
                is_valid = cached > 0
            if is_valid:
                tokens.append(token)
                position, token = end, longest_match[end]
            else:
                token = next_prefix[token]
        return tokens


class BacktrackingEncoder(WordEncoder):
    """Splits unseen words with ``SPLIT_PATTERN`` and encodes each piece. Each worker builds its own automaton."""

    @cached_property
    def _backtracker(self) -> BacktrackingTokenizer:
        return BacktrackingTokenizer(self.ranks)

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        split = regex.compile(SPLIT_PATTERN).findall
        encode = self._backtracker.encode
        encoded = []
        for word in words:
            ids = []
            for piece in split(word.decode("utf-8", "replace")):
                ids += encode(piece.encode().decode("latin-1"))
            encoded.append(array("i", ids).tobytes())
        return encoded


def bpe_encode(
    spark: SparkSession, text: Column | str, ranks: dict[bytes, int]
) -> Column:
    """Encode text of any length to token ids, with no special tokens. Null or empty text gives an empty array.

    Rows are encoded independently and without a shuffle, so duplicate rows get the same ids and other
    columns have no effect. Malformed UTF-8 is replaced with U+FFFD. Letters and digits are classified
    by the Unicode version that the ``regex`` package supports.
    """
    return token_ids(spark, text, BacktrackingEncoder(ranks))


def bpe_decode(
    spark: SparkSession, ids: Column | str, ranks: dict[bytes, int]
) -> Column:
    """Decode token ids to bytes. Nulls decode to empty bytes; an out-of-vocabulary id raises an error."""
    vocab_broadcast = broadcast(spark, tokens_by_id(ranks))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        data, token_offsets = get_bytes_and_offsets(
            vocab_broadcast.value.take(ids.flatten())
        )
        return to_binary_array(
            data,
            token_offsets[
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )

    return decode(ids)
