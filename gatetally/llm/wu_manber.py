"""Multi-pattern search over sequences of integers (Wu and Manber, 1994).

The last few symbols in the window form a block. A shift table gives how far the window can advance without missing
a match. Where the shift is zero, the block's hash selects a bucket of patterns, a prefix hash filters it, and direct
comparison verifies the candidates. The text is split into lanes whose windows advance together in vectorized operations.
"""

from collections.abc import Iterator

import numpy as np

from gatetally.llm.ragged import bounded_slices, expand_ranges

_BLOCK_SYMBOLS = 3
_LANE_SYMBOLS = 128
_COMPARISONS_PER_BATCH = 2**17
_MAX_TABLE_BITS = 24
# 2**64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PatternSet:
    """Distinct patterns of equal length, given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(_BLOCK_SYMBOLS, (self.length + 1) // 2)
        self._table_bits = min(_MAX_TABLE_BITS, patterns.size.bit_length() + 2)

        symbols = patterns.ravel()
        starts = np.arange(0, patterns.size, self.length)
        last_block = self.length - self._block
        self._shifts = np.full(
            2**self._table_bits, last_block + 1, np.min_scalar_type(last_block + 1)
        )
        for offset in range(last_block + 1):
            self._shifts[self._block_hashes(symbols, starts + offset)] = (
                last_block - offset
            )
        keys = self._bucket_keys(symbols, starts)
        self._by_key = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._by_key]

    def occurrences(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(start, pattern index)`` arrays for all matches, including overlapping ones, in bounded batches."""
        starts = self._unskippable_starts(text)
        keys = self._bucket_keys(text, starts)
        bucket_starts, bucket_stops = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        for chunk in bounded_slices(
            bucket_stops - bucket_starts, _COMPARISONS_PER_BATCH
        ):
            candidate_idx, key_idx = expand_ranges(
                bucket_starts[chunk], bucket_stops[chunk]
            )
            positions = starts[chunk][candidate_idx]
            pattern_idx = self._by_key[key_idx]
            is_match = (
                text[positions[:, None] + np.arange(self.length)]
                == self.patterns[pattern_idx]
            ).all(axis=1)
            yield positions[is_match], pattern_idx[is_match]

    def _unskippable_starts(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate window positions, where the shift is zero."""
        num_positions = len(text) - self.length + 1
        cursors = np.arange(0, num_positions, _LANE_SYMBOLS)
        lane_ends = np.minimum(cursors + _LANE_SYMBOLS, num_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._block_hashes(text, cursors + self.length - self._block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _bucket_keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffix_hashes = self._block_hashes(symbols, starts + self.length - self._block)
        return suffix_hashes << self._table_bits | self._block_hashes(symbols, starts)

    def _block_hashes(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self._block):
            hashes = (
                hashes + symbols[starts + offset].astype(np.uint64)
            ) * _HASH_MULTIPLIER
        return (hashes >> (64 - self._table_bits)).astype(np.int64)
