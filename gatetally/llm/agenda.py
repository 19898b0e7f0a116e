"""Apply byte-pair encoding (BPE) merges to adjacent symbols in score order.

A word's merge candidates are its adjacent symbol pairs that form a vocabulary piece. The highest-scoring pair
(leftmost on ties) is merged and the two resulting pairs are considered, until no candidates remain. Short words
are merged in vectorized batches, one per matrix row; long words use a heap.
"""

from collections.abc import Mapping
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np

from gatetally.llm.ragged import expand_ranges

NO_SYMBOL = -1

# Length buckets: each word is padded up to the next of these lengths.
_ROW_LENGTHS = (1, 4, 7, 11, 15, 31, 63)


class BpeMerger:
    """Apply BPE merges. ``merges`` maps symbol pairs to their merged piece, and ``scores`` has one score per piece."""

    def __init__(
        self, merges: Mapping[tuple[int, int], int], scores: list[float]
    ) -> None:
        self._merges = merges
        # The trailing infinite cost belongs to NO_SYMBOL (index -1).
        self._costs = np.append(np.negative(scores), np.inf).astype(np.float32)
        pairs = sorted(merges)
        self._pair_keys = np.array(
            [*(left << 32 | right for left, right in pairs), np.iinfo(np.int64).max]
        )
        self._pair_pieces = np.array([*map(merges.get, pairs), NO_SYMBOL])

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Merge symbols within each word delimited by ``offsets``.

        Each piece is stored at its first position, and its remaining positions are set to ``NO_SYMBOL``.
        """
        merged, lengths = symbols.copy(), np.diff(offsets)
        for prev_max_length, max_length in pairwise(_ROW_LENGTHS):
            word_indices = np.flatnonzero(
                (lengths > prev_max_length) & (lengths <= max_length)
            )
            rows, positions = expand_ranges(
                offsets[word_indices], offsets[word_indices + 1]
            )
            flat_indices = (
                rows * (max_length + 1) + positions - offsets[word_indices][rows]
            )
            padded = np.full(len(word_indices) * (max_length + 1), NO_SYMBOL)
            padded[flat_indices] = symbols[positions]
            merged[positions] = self._merge_rows(padded, max_length + 1)[flat_indices]
        for word_index in np.flatnonzero(lengths > _ROW_LENGTHS[-1]):
            span = slice(offsets[word_index], offsets[word_index + 1])
            merged[span] = self._merge_long_word(symbols[span].tolist())
        return merged

    def _merge_rows(self, symbols: np.ndarray, width: int) -> np.ndarray:
        """Apply merges in place to a flattened matrix. Every row must end with ``NO_SYMBOL``."""
        next_pos, prev_pos = (
            np.roll(np.arange(len(symbols)), shift) for shift in (-1, 1)
        )
        pieces = np.full(len(symbols), NO_SYMBOL)
        merge_costs = np.full(len(symbols), np.inf, np.float32)

        def update_candidates(left: np.ndarray) -> None:
            keys = symbols[left] << 32 | symbols[next_pos[left]]
            merge_costs[left] = np.inf
            left, keys = left[keys >= 0], keys[keys >= 0]
            pair_indices = np.searchsorted(self._pair_keys, keys)
            pieces[left] = matched_pieces = np.where(
                self._pair_keys[pair_indices] == keys,
                self._pair_pieces[pair_indices],
                NO_SYMBOL,
            )
            merge_costs[left] = self._costs[matched_pieces]

        update_candidates(np.flatnonzero(symbols != NO_SYMBOL))
        rows = np.arange(len(symbols) // width)
        while len(rows):
            best_positions = rows * width + merge_costs.reshape(-1, width)[rows].argmin(
                axis=1
            )
            has_candidate = merge_costs[best_positions] < np.inf
            rows, left = rows[has_candidate], best_positions[has_candidate]
            right = next_pos[left]
            symbols[left], symbols[right], merge_costs[right] = (
                pieces[left],
                NO_SYMBOL,
                np.inf,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            update_candidates(np.concatenate([prev_pos[left], left]))
        return symbols

    def _merge_long_word(self, word: list[int]) -> list[int]:
        symbols = [*word, NO_SYMBOL]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(word)))
        heap: list[tuple[float, int, int]] = []

        def lookup_merge(left: int) -> int | None:
            return (
                self._merges.get((symbols[left], symbols[next_pos[left]]))
                if left >= 0
                else None
            )

        def push_candidate(left: int) -> None:
            if (piece := lookup_merge(left)) is not None:
                heappush(heap, (self._costs.item(piece), left, piece))

        for position in range(len(word)):
            push_candidate(position)
        while heap:
            _, left, piece = heappop(heap)
            # A heap entry is stale once either of its symbols has been merged with another.
            if lookup_merge(left) == piece:
                right = next_pos[left]
                symbols[left], symbols[right] = piece, NO_SYMBOL
                next_pos[left] = next_pos[right]
                prev_pos[next_pos[left]] = left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return symbols[:-1]
