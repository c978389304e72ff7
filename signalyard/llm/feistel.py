"""A keyed permutation of ``range(size)`` that needs no lookup table or sort (Black and Rogaway, 2002).

A Feistel network permutes all integers of a given even bit width, regardless of its round function.
Reapplying it until the result is below ``size`` ("cycle-walking") restricts it to a permutation
of ``range(size)``. Fewer than four applications are needed on average.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from signalyard.llm.arrays import hash_rows


@dataclass(frozen=True)
class Permutation:
    """A pseudorandom permutation of ``range(size)`` determined by ``key``."""

    size: int
    key: str

    def _subkeys(self) -> list[int]:
        return np.frombuffer(hashlib.sha512(self.key.encode()).digest(), "<u8").tolist()

    def _walk(self, numbers: np.ndarray, subkeys: Sequence[int]) -> np.ndarray:
        numbers = np.asarray(numbers).astype(np.uint64)
        if (numbers >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} are permuted.")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        pending = np.arange(len(numbers))
        while len(pending):
            left = numbers[pending] >> half_bits
            right = numbers[pending] & mask
            for subkey in subkeys:
                left, right = right, left ^ hash_rows([right], seeds=subkey) & mask
            numbers[pending] = (
                right << half_bits | left
            )  # Swap halves so that reversing the subkeys gives the inverse
            pending = pending[numbers[pending] >= self.size]
        return numbers.view(np.int64)

    def forward(self, numbers: np.ndarray) -> np.ndarray:
        """Return the permuted position of each number."""
        return self._walk(numbers, self._subkeys())

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        """Return the original number for each permuted position."""
        return self._walk(positions, self._subkeys()[::-1])
