"""Exact cosine nearest-neighbour search over sparse vectors, using a block-max inverted index (Ding and Suel, 2011).

The short posting lists of rare terms contribute most of the similarity and are scanned in full. The long lists of
common terms hold most of the postings. They are split into row blocks that record each term's maximum weight, and a
block is scanned only if its upper bound could still reach the k-th best score.

Weights are quantized to multiples of 2**-24. This makes their sums exact in any order, so equal similarities are true
ties and rounding never puts an upper bound below a score.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from gatetally.llm.block_search import search_blocks
from gatetally.llm.ragged import list_indices_to_offsets, offsets_to_list_indices

_QUANTIZATION_STEP = 2.0**-24
_BLOCK_ROWS = 256
# A posting list is long if it covers more than 1 in N rows, so its dense blocks use at most N cells per posting.
_LONG_LIST_ROWS = 20
_CELLS_PER_BATCH = 2**22


class SparseRows(NamedTuple):
    """CSR matrix of positive values. Row ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``terms`` and ``values``."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @property
    def size(self) -> int:
        return len(self.offsets) - 1

    def unit_length(self) -> "SparseRows":
        row_indices = offsets_to_list_indices(self.offsets)
        norms = np.sqrt(np.bincount(row_indices, self.values**2, self.size))
        return self._replace(
            values=(
                np.ceil(self.values / norms[row_indices] / _QUANTIZATION_STEP)
                * _QUANTIZATION_STEP
            ).astype(np.float32)
        )

    def only(self, mask: np.ndarray) -> "SparseRows":
        """Filter the entries by a boolean mask, preserving the number of rows."""
        cumulative_counts = np.cumulative_sum(
            mask, dtype=np.int32, include_initial=True
        )
        return SparseRows(
            cumulative_counts[self.offsets], self.terms[mask], self.values[mask]
        )

    def runs(self, batch_size: int) -> Iterator[tuple[slice, "SparseRows"]]:
        """Yield ``(row_slice, batch)`` for each batch of up to ``batch_size`` rows."""
        for start in range(0, self.size, batch_size):
            offsets = self.offsets[start : start + batch_size + 1]
            terms, values = (
                entries[offsets[0] : offsets[-1]]
                for entries in (self.terms, self.values)
            )
            yield slice(start, start + batch_size), SparseRows(
                offsets - offsets[0], terms, values
            )


class CosineIndex:
    """Block-max index. Normalize rows and queries with ``unit_length``; query term ids must be below ``term_count``."""

    def __init__(self, rows: SparseRows, term_count: int) -> None:
        posting_counts = np.zeros(term_count, np.int64)
        np.add.at(posting_counts, rows.terms, 1)
        self._long_count = np.count_nonzero(
            posting_counts > max(rows.size / _LONG_LIST_ROWS, 1)
        )
        self._columns = np.full(term_count, -1, np.int32)
        self._columns[
            np.argsort(-posting_counts, kind="stable")[: self._long_count]
        ] = np.arange(self._long_count)

        # Cluster rows by their common terms to keep the block maxima of the other terms low.
        term_bitmaps = np.zeros((rows.size, -(-self._long_count // 8)), np.uint8)
        for row_slice, batch in rows.runs(_BLOCK_ROWS):
            term_bitmaps[row_slice] = np.packbits(self._common_part(batch) > 0, axis=1)
        row_order = np.lexsort([np.arange(rows.size), *term_bitmaps.T[::-1]])
        row_positions = np.argsort(row_order).astype(np.int32)
        self._block_rows = np.append(
            row_order, np.full(-rows.size % _BLOCK_ROWS, -1)
        ).reshape(-1, _BLOCK_ROWS)

        self._offsets, self._places, self._weights = self._short_lists(
            rows, row_positions
        )
        self._blocks = np.zeros((*self._block_rows.shape, self._long_count), np.float32)
        for row_slice, batch in rows.runs(_BLOCK_ROWS):
            self._blocks[np.divmod(row_positions[row_slice], _BLOCK_ROWS)] = (
                self._common_part(batch)
            )
        self._maxima = self._blocks.max(axis=1)

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of each query's ``k`` nearest rows.

        Ties go to the lower row index. Results are padded with row -1 and similarity 0.
        """
        rows = np.zeros((queries.size, k), np.int64)
        similarities = np.zeros((queries.size, k))
        batch_size = max(
            1, _CELLS_PER_BATCH // max(self._block_rows.size, self._long_count, 1)
        )
        for row_slice, batch in queries.runs(batch_size):
            rows[row_slice], similarities[row_slice] = self._search(batch, k)
        return rows, similarities * (rows >= 0)

    def _search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        common_weights = self._common_part(queries).astype(float)
        rare_scores = self._rare_sums(queries)

        def score_block(block: int, active_queries: np.ndarray) -> np.ndarray:
            return (
                rare_scores[active_queries, block]
                + common_weights[active_queries] @ self._blocks[block].astype(float).T
            )

        upper_bounds = rare_scores.max(axis=2) + common_weights @ self._maxima.T
        return search_blocks(
            upper_bounds,
            score_block,
            self._block_rows,
            k,
            floors=np.full(queries.size, _QUANTIZATION_STEP**2),
        )

    def _short_lists(
        self, rows: SparseRows, row_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rare_entries = rows.only((self._columns < 0)[rows.terms])
        order = np.argsort(rare_entries.terms).astype(np.int32)
        offsets = list_indices_to_offsets(rare_entries.terms[order], len(self._columns))
        return (
            offsets,
            np.repeat(row_positions, np.diff(rare_entries.offsets))[order],
            rare_entries.values[order],
        )

    def _common_part(self, rows: SparseRows) -> np.ndarray:
        common_entries = rows.only(self._columns[rows.terms] >= 0)
        matrix = np.zeros((rows.size, self._long_count), np.float32)
        matrix[
            offsets_to_list_indices(common_entries.offsets),
            self._columns[common_entries.terms],
        ] = common_entries.values
        return matrix

    def _rare_sums(self, queries: SparseRows) -> np.ndarray:
        """Return the partial scores from the short posting lists, indexed by query, block and row."""
        scores = np.empty((queries.size, self._block_rows.size))
        stops = self._offsets[queries.terms + 1]
        values = queries.values.astype(float)
        all_lengths = stops - self._offsets[queries.terms]
        for query, (start, stop) in enumerate(pairwise(queries.offsets)):
            lengths = all_lengths[start:stop]
            postings = np.repeat(stops[start:stop] - np.cumsum(lengths), lengths)
            postings += np.arange(len(postings))
            products = np.repeat(values[start:stop], lengths)
            products *= self._weights.take(postings)
            scores[query] = np.bincount(
                self._places.take(postings), products, scores.shape[1]
            )
        return scores.reshape(queries.size, *self._block_rows.shape)
