"""A keyed permutation of 0 to n - 1 that any task can evaluate for any index, without a lookup table.

A Feistel network permutes integers with an even bit width. Out-of-range results are fed through it again until they
are in range (cycle walking; Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002), which takes fewer than
four iterations on average. It is suitable for shuffling but is not cryptographically secure.
"""

import hashlib
from dataclasses import dataclass

import numpy as np

from mealspark.llm.text_arrays import mix64

_N_STEPS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of ``range(size)``, determined by ``key``."""

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, self._step_keys())

    def inverse(self, indices: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(indices, self._step_keys()[::-1])

    def _step_keys(self) -> np.ndarray:
        return np.frombuffer(
            hashlib.shake_128(self.key.encode()).digest(8 * _N_STEPS), "<u8"
        )

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64(2**half_bits - 1)
        left, right = values >> half_bits, values & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        return right << half_bits | left

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
