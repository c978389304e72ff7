"""Shared utilities for byte-level tokenizers: rank files, the split pattern and a cache of encoded words."""

from __future__ import annotations

import base64
from abc import ABC, abstractmethod
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.arrays import (
    to_binary_array,
    to_list_array,
    broadcast,
    get_bytes_and_offsets,
    hash_rows,
    lengths_to_offsets,
    iter_text_blocks,
)

# Pre-tokenization pattern for the rank files. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lead bytes of the UTF-8 sequences that can encode whitespace.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
# Per-worker word cache limits: entry count, total bytes, hash slots and maximum word length.
_MEMO_WORDS = 1_500_000
_CACHE_BYTES = 40 << 20
_CACHE_SLOTS = 1 << 22
_CACHE_MAX_WORD_BYTES = 48


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one Base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def tokens_by_id(ranks: dict[bytes, int]) -> pa.BinaryArray:
    """Return the token bytes indexed by id. Unused ids map to empty bytes."""
    by_rank = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)], pa.binary()
    )


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that are followed by non-whitespace within the same text.

    The split pattern always starts a new match at these positions.
    """
    space_positions = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    mask = np.zeros(len(data) + 1, bool)
    mask[space_positions] = ~np.isin(
        data[space_positions + 1], list(_WHITESPACE_LEAD_BYTES)
    )
    mask[offsets - 1] = False
    return mask


def _compute_cache_slots(words: pa.BinaryArray) -> np.ndarray:
    """Hash each word to a cache slot using its length and its first and last eight bytes."""
    data, offsets = get_bytes_and_offsets(words)
    lengths = np.diff(offsets)
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)
    )
    affix_lengths = np.minimum(lengths, 8)
    unused_bits = (64 - 8 * affix_lengths).view(np.uint64)
    affixes = [
        uint64_windows[starts] << unused_bits
        for starts in (offsets[:-1], offsets[1:] - affix_lengths)
    ]
    return (hash_rows([lengths, *affixes]) % _CACHE_SLOTS).view(np.int64)


class _ByteStringBuffer:
    """Contiguous buffer of byte strings, with the empty string at index 0.

    Appends happen in place, whereas extending an Arrow array would require a copy.
    """

    def __init__(self):
        self._data = bytearray()
        self._offsets = array("i", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + self._offsets.itemsize * len(self)

    def take(self, indices: np.ndarray) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)

    def extend(self, strings: pa.BinaryArray) -> None:
        data, offsets = get_bytes_and_offsets(strings)
        self._offsets.extend((offsets[1:] + len(self._data)).tolist())
        self._data += data.data

    def truncate(self, size: int) -> None:
        del self._data[self._offsets[size] :], self._offsets[size + 1 :]


class _WordCache:
    """Direct-mapped cache of words to token ids, stored in flat arrays to avoid per-word Python objects.

    On a collision, the slot keeps its existing word.
    """

    def __init__(self):
        self._entries = np.zeros(
            _CACHE_SLOTS, np.int32
        )  # Unused slots point to the empty word at index 0
        self._words = _ByteStringBuffer()
        self._ids = _ByteStringBuffer()

    def recall(
        self, words: pa.BinaryArray, encode: Callable[[list[bytes]], list[bytes]]
    ) -> pa.BinaryArray:
        """Return the packed token ids of distinct ``words``, calling ``encode`` on the cache misses."""
        slots = _compute_cache_slots(words)
        entries = self._entries[slots]
        is_miss = pc.not_equal(self._words.take(entries), words)
        new_words = words.filter(is_miss)
        new_ids = pa.array(
            encode(new_words.to_numpy(zero_copy_only=False).tolist()), pa.binary()
        )
        ids = pc.replace_with_mask(self._ids.take(entries), is_miss, new_ids)
        self._remember(
            slots[is_miss.to_numpy(zero_copy_only=False)], new_words, new_ids
        )
        return ids

    def _remember(
        self, slots: np.ndarray, words: pa.BinaryArray, ids: pa.BinaryArray
    ) -> None:
        if (
            len(self._words) > _MEMO_WORDS
            or self._words.nbytes + self._ids.nbytes > _CACHE_BYTES
        ):
            n_retained = (
                len(self._words) // 2 + 1
            )  # Evict the newest half, since frequent words are cached early
            self._entries[self._entries >= n_retained] = 0
            self._words.truncate(n_retained)
            self._ids.truncate(n_retained)
        cacheable = np.flatnonzero(
            (self._entries[slots] == 0)
            & (pc.binary_length(words).to_numpy() <= _CACHE_MAX_WORD_BYTES)
        )
        first_entry = len(self._words)
        self._words.extend(words.take(cacheable))
        self._ids.extend(ids.take(cacheable))
        self._entries[slots[cacheable]] = np.arange(first_entry, len(self._words))


class WordEncoder(ABC):
    """Base class that encodes texts word by word and caches the results. Subclasses encode the cache misses."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes.")
        self.ranks = ranks

    @cached_property
    def _memo(self) -> _WordCache:
        return _WordCache()

    @abstractmethod
    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Return the token ids of each word as packed 32-bit integers."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = _word_start_mask(data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._memo.recall(words.dictionary, self.encode_words)
        ids, word_offsets = get_bytes_and_offsets(encoded.take(words.indices))
        return to_list_array(
            ids.view(np.int32),
            np.diff(word_offsets[np.searchsorted(boundaries, offsets)]) // 4,
        )


class TiktokenEncoder(WordEncoder):
    """Encodes cache misses with the native ``tiktoken`` library, batching them into as few calls as possible."""

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return np.diff(get_bytes_and_offsets(tokens_by_id(self.ranks))[1])

    @cached_property
    def _unsplit_encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "pieces", pat_str=r"[\s\S]+", mergeable_ranks=self.ranks, special_tokens={}
        )

    def _encode_by_pieces(self, word: bytes) -> bytes:
        pieces = regex.findall(SPLIT_PATTERN, word.decode(errors="replace"))
        return b"".join(map(self._unsplit_encoding.encode_to_numpy, pieces))

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        data, offsets = get_bytes_and_offsets(pa.array(words, pa.binary()))
        # The first word of a text could merge with the preceding word, so it starts a new chunk.
        chunks = np.split(data, offsets[~_word_start_mask(data, offsets)[offsets]])
        try:
            ids = np.concatenate(
                [
                    self._encoding.encode_to_numpy(chunk.tobytes().decode())
                    for chunk in chunks
                ]
            )
        except (
            ValueError
        ):  # Malformed UTF-8, or a whitespace run too long for tiktoken's regex engine
            return list(map(self._encode_by_pieces, words))
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_lengths[ids]), offsets
        )
        return (
            to_binary_array(ids, 4 * id_offsets).to_numpy(zero_copy_only=False).tolist()
        )


def token_ids(spark: SparkSession, text: Column | str, encoder: WordEncoder) -> Column:
    """Encode text of any length to token ids, with no special tokens. Null or empty text gives an empty array."""
    broadcast_encoder = broadcast(spark, encoder)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_encoder.value.encode(block) for block in iter_text_blocks(texts)]
        )

    return encode(text)


def pack_token_ids(ids: Column | str, width: int) -> Column:
    """Pack token ids as little-endian unsigned integers, skipping nulls. Each id must fit in ``width`` bytes."""

    @F.arrow_udf("binary")
    def pack(ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten()
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        if flat_ids.null_count:
            offsets = lengths_to_offsets(
                flat_ids.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        values = flat_ids.drop_null().cast(f"uint{8 * width}").to_numpy()
        return to_binary_array(values.astype(f"<u{width}", copy=False), offsets * width)

    return pack(ids)
