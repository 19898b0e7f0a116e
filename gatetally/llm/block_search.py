"""Exact top-k search that prunes blocks of rows whose upper bound is below the current k-th score."""

from collections.abc import Callable, Iterator

import numpy as np

BlockScorer = Callable[[int, np.ndarray], np.ndarray]
"""Takes a block index and query indices. Returns each query's score against every row of the block."""

_NO_ROW = np.iinfo(np.int64).max


def search_blocks(
    upper_bounds: np.ndarray,
    score_block: BlockScorer,
    block_rows: np.ndarray,
    k: int,
    floors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` rows and scores, ordered by descending score, then ascending row index.

    ``block_rows[block]`` holds a block's row indices, and ``upper_bounds[query, block]`` bounds their scores. Each
    query visits blocks in descending order of upper bound, until the bound falls below its k-th score. Rows below the
    query's minimum score in ``floors`` are excluded; unfilled result slots get that minimum score and row index -1.
    """
    top_rows = np.full((len(upper_bounds), k), _NO_ROW)
    top_scores = np.repeat(floors[:, None], k, axis=1)
    for block, queries in _schedule_block_visits(upper_bounds, top_scores[:, -1]):
        block_scores = score_block(block, queries)
        has_candidates = block_scores.max(axis=1) >= top_scores[queries, -1]
        queries = queries[has_candidates]
        block_scores = block_scores[has_candidates]
        kth = max(block_scores.shape[1] - k, 0)
        hit_queries, hit_offsets = np.nonzero(
            block_scores
            >= np.maximum(
                np.partition(block_scores, kth)[:, [kth]], top_scores[queries, -1:]
            )
        )

        candidate_queries = np.append(
            np.repeat(np.arange(len(queries)), k), hit_queries
        )
        candidate_rows = np.append(top_rows[queries], block_rows[block, hit_offsets])
        candidate_scores = np.append(
            top_scores[queries], block_scores[hit_queries, hit_offsets]
        )
        order = np.lexsort((candidate_rows, -candidate_scores, candidate_queries))
        top_indices = order[
            np.searchsorted(candidate_queries[order], np.arange(len(queries)))[:, None]
            + np.arange(k)
        ]
        top_rows[queries], top_scores[queries] = (
            candidate_rows[top_indices],
            candidate_scores[top_indices],
        )
    return np.where(top_rows == _NO_ROW, -1, top_rows), top_scores


def _schedule_block_visits(
    upper_bounds: np.ndarray, kth_scores: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield blocks with the queries that still need to score them. The caller increases ``kth_scores`` in place.

    All queries advance together in rounds of 1, 4, 16... blocks each, so a block is scored for many queries at once.
    """
    block_order = np.argsort(-upper_bounds, axis=1, kind="stable")
    start = 0
    while start < upper_bounds.shape[1]:
        round_blocks = block_order[:, start : 4 * start + 1]
        visit_mask = np.zeros(upper_bounds.shape, bool)
        np.put_along_axis(
            visit_mask,
            round_blocks,
            np.take_along_axis(upper_bounds, round_blocks, axis=1)
            >= kth_scores[:, None],
            axis=1,
        )
        if not visit_mask.any():
            return
        for block in np.flatnonzero(visit_mask.any(axis=0)):
            queries = np.flatnonzero(
                visit_mask[:, block] & (upper_bounds[:, block] >= kth_scores)
            )
            if len(queries):
                yield int(block), queries
        start = 4 * start + 1
