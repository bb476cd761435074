"""A log-frequency Bloom filter (Talbot and Osborne, 2007), made of independently built shards.

A count is quantised to a level on a logarithmic scale, and its key is inserted once for each level
up to that one. A lookup probes successive levels until the first miss. The filter can therefore
overestimate a count, very rarely by more than one level, but never underestimates it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import ceil, log

import numpy as np

from tickloom.llm.arrays import mix64

# Number of keys probed per chunk, small enough to fit in the CPU cache.
_CHUNK_SIZE = 2**14


@dataclass(frozen=True)
class LogFrequencyCode:
    """Encodes counts as levels that grow by the factor ``base``.

    Each (key, level) entry takes ``bits_per_entry`` bits.
    """

    base: float = 2.0
    bits_per_entry: int = 8

    def __post_init__(self):
        if self.base < 1.2 or self.bits_per_entry < 2:
            raise ValueError("base must be at least 1.2, and bits_per_entry at least 2")

    @cached_property
    def thresholds(self) -> np.ndarray:
        """The minimum count for each level, starting at level 1."""
        min_counts = [1]
        while (next_count := ceil(min_counts[-1] * self.base)) < 2**62:
            min_counts.append(next_count)
        return np.array(min_counts)

    def count_of(self, levels: np.ndarray) -> np.ndarray:
        """Estimate the count for each level as the geometric mean of its bounds."""
        lower = self.thresholds[:-1].astype(float)
        upper = self.thresholds[1:] - 1
        return np.concatenate(([0], np.sqrt(lower * upper), self.thresholds[-1:]))[
            levels
        ]

    def level_of(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.thresholds, counts, "right")

    def build_shard(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a filter sized for the given 32-bit keys and return its packed bytes."""
        levels = self.level_of(counts)
        keys = keys.astype(np.uint64)
        bits = np.zeros(max(64, ceil(levels.sum() * self.bits_per_entry / 8)) * 8, bool)
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            for positions in self._places(keys, level, len(bits)):
                bits[positions] = True
        return np.packbits(bits, bitorder="little")

    def levels(
        self, data: np.ndarray, bounds: np.ndarray, shards: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Read each key's level from its shard, ``data[bounds[shard]:bounds[shard + 1]]``."""
        key_levels = np.zeros(len(keys), np.uint8)
        first_bit = bounds[:-1] * 8
        bit_count = np.diff(bounds).astype(np.uint64) * 8
        active_idx = np.arange(len(keys))
        for level in range(1, len(self.thresholds) + 1):
            for start in range(0, len(active_idx), _CHUNK_SIZE):
                chunk = active_idx[start : start + _CHUNK_SIZE]
                offsets = first_bit[shards[chunk]]
                sizes = bit_count[shards[chunk]]
                present = np.ones(len(chunk), np.uint8)
                for positions in self._places(
                    keys[chunk].astype(np.uint64), level, sizes
                ):
                    positions += offsets
                    present &= data.take(positions >> 3) >> (positions & 7).astype(
                        np.uint8
                    )
                key_levels[chunk] += present
            active_idx = active_idx[key_levels[active_idx] == level]
        return key_levels

    def _places(
        self, keys: np.ndarray, level: int, size: np.ndarray | int
    ) -> Iterator[np.ndarray]:
        """Yield the keys' bit positions at the given level, using double hashing."""
        hashed = mix64(keys | level << 32)
        step = hashed << 32 | hashed >> 32
        for _ in range(round(self.bits_per_entry * log(2))):
            yield ((hashed >> 32) * size >> 32).view(np.int64)
            hashed += step
