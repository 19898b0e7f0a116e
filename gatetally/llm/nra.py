"""Top-k retrieval over impact-sorted posting lists using No Random Access (NRA; Fagin, Lotem and Naor, 2003).

Lists are scanned sequentially to increasing depths. A document's lower bound is its accumulated score. Its upper bound
adds the impact at the cursor of each list in which it has not yet appeared. A document is pruned once its upper bound
falls below the k-th largest lower bound, and a list is scanned further only while its unread postings may contain a
candidate. On termination the two bounds are equal for every remaining candidate, so scores and ties are exact.
"""

from typing import NamedTuple

import numpy as np

from gatetally.llm.ragged import expand_ranges

_INITIAL_DEPTH = 32


class PostingLists(NamedTuple):
    """List ``i`` is the slice ``offsets[i]:offsets[i + 1]`` of ``documents`` and ``impacts``, by descending impact."""

    offsets: np.ndarray
    documents: np.ndarray
    impacts: np.ndarray
    document_count: int


class Ranking(NamedTuple):
    documents: np.ndarray
    scores: np.ndarray
    postings_read: int


def find_top_k_documents(
    index: PostingLists,
    terms: np.ndarray,
    weights: np.ndarray,
    k: int,
    external_scores: np.ndarray,
) -> Ranking:
    """Return the top ``k`` documents with a positive weighted impact sum over ``terms``, breaking ties by lowest id.

    ``external_scores`` from other searches count towards the top-k threshold, and documents below it are excluded.
    """
    cursors = index.offsets[terms]
    end_offsets = index.offsets[terms + 1]
    lower_bounds = np.zeros(index.document_count, np.int64)
    is_candidate = np.ones(index.document_count, bool)
    # The (list, document) pairs seen so far for the remaining candidates.
    seen_lists = seen_documents = np.empty(0, np.intp)
    depth, is_active = _INITIAL_DEPTH, weights > 0
    while is_active.any():
        next_cursors = np.minimum(cursors + depth * is_active, end_offsets)
        list_indices, postings = expand_ranges(cursors, next_cursors)
        documents = index.documents[postings]
        np.add.at(
            lower_bounds, documents, weights[list_indices] * index.impacts[postings]
        )
        seen_lists = np.append(seen_lists, list_indices)
        seen_documents = np.append(seen_documents, documents)
        cursors, depth = next_cursors, 2 * depth

        frontier = (
            weights * index.impacts.take(cursors, mode="clip") * (cursors < end_offsets)
        )
        upper_bounds = lower_bounds + frontier.sum()
        np.subtract.at(upper_bounds, seen_documents, frontier[seen_lists])
        is_candidate &= (
            upper_bounds
            >= np.partition(
                np.concatenate(
                    [lower_bounds[is_candidate], external_scores, np.ones(k, np.int64)]
                ),
                -k,
            )[-k]
        )
        keep_mask = is_candidate[seen_documents]
        seen_lists = seen_lists[keep_mask]
        seen_documents = seen_documents[keep_mask]
        is_active = (frontier > 0) & (
            np.bincount(seen_lists, minlength=len(terms))
            < np.count_nonzero(is_candidate)
        )

    candidates = np.flatnonzero(is_candidate & (lower_bounds > 0))
    top_documents = candidates[np.argsort(-lower_bounds[candidates], kind="stable")[:k]]
    return Ranking(
        top_documents,
        lower_bounds[top_documents],
        int((cursors - index.offsets[terms]).sum()),
    )
