"""Top-k retrieval over impact-sorted posting lists with no random access (Fagin et al., 2003).

The lists are scanned in lockstep, highest impact first. A document's lower bound is the sum of the
impacts read for it so far. Its upper bound adds the next impact of every list in which it has not
yet appeared. A document is pruned once its upper bound ranks below the k-th best lower bound, and
the scan stops when the bounds of all remaining candidates have converged.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cellwatch.llm.words import concat_ranges

_FIRST_READ = 128


class PostingLists(NamedTuple):
    """Posting lists sorted by descending impact; list ``i`` spans ``offsets[i]:offsets[i + 1]``.

    Document ids are in ``[0, n_docs)`` and appear at most once per list.
    """

    docs: np.ndarray
    impacts: np.ndarray
    offsets: np.ndarray
    n_docs: int


class Ranking(NamedTuple):
    """Documents and their exact scores in descending order, with the number of postings read."""

    docs: np.ndarray
    scores: np.ndarray
    n_read: int


def get_top_k_documents(
    postings: PostingLists, list_ids: np.ndarray, weights: np.ndarray, k: int
) -> Ranking:
    """Return the top ``k`` documents by positive weighted sum of impacts. Lower ids win ties."""
    cursors = postings.offsets[list_ids]
    ends = postings.offsets[list_ids + 1]
    lower = np.zeros(postings.n_docs, np.int64)
    is_candidate = np.ones(postings.n_docs, bool)
    candidates = np.arange(postings.n_docs)
    active_lists = np.arange(len(list_ids))
    # Parallel arrays of the (candidate, active list) pairs seen so far.
    seen_docs = candidates[:0]
    seen_lists = active_lists[:0]
    batch_size, n_read = _FIRST_READ, 0
    while len(active_lists):
        sizes = np.minimum(ends[active_lists] - cursors[active_lists], batch_size)
        positions = concat_ranges(cursors[active_lists], sizes)
        read_lists = np.repeat(active_lists, sizes)
        cursors[active_lists] += sizes
        batch_size = 2 * batch_size
        n_read = n_read + len(positions)

        read_mask = is_candidate[postings.docs[positions]]
        positions = positions[read_mask]
        read_lists = read_lists[read_mask]
        np.add.at(
            lower,
            postings.docs[positions],
            weights[read_lists] * postings.impacts[positions],
        )
        seen_docs = np.concatenate([seen_docs, postings.docs[positions]])
        seen_lists = np.concatenate([seen_lists, read_lists])

        next_scores = np.where(
            cursors < ends, weights * postings.impacts.take(cursors, mode="clip"), 0
        )
        upper = lower + next_scores.sum()
        np.subtract.at(upper, seen_docs, next_scores[seen_lists])
        is_candidate[candidates] = _top_k_candidate_mask(
            lower[candidates], upper[candidates], k
        )
        candidates = candidates[is_candidate[candidates]]

        # Stop scanning a list once it is exhausted or every candidate has appeared in it.
        seen_mask = is_candidate[seen_docs]
        n_seen = np.bincount(seen_lists[seen_mask], minlength=len(list_ids))
        is_active = (next_scores > 0) & (n_seen < len(candidates))
        cursors[~is_active] = ends[~is_active]
        keep_mask = seen_mask & is_active[seen_lists]
        seen_docs = seen_docs[keep_mask]
        seen_lists = seen_lists[keep_mask]
        active_lists = np.flatnonzero(is_active)
    top_docs = candidates[lower[candidates] > 0]
    top_docs = top_docs[np.argsort(-lower[top_docs], kind="stable")]
    return Ranking(top_docs, lower[top_docs], n_read)


def _top_k_candidate_mask(lower: np.ndarray, upper: np.ndarray, k: int) -> np.ndarray:
    """Flag entries that can still reach a positive top-``k`` score. Lower indices win ties."""
    if len(lower) <= k:
        return upper > 0
    kth_score = np.partition(lower, -k)[-k]
    kth_index = np.flatnonzero(lower == kth_score)[
        k - 1 - np.count_nonzero(lower > kth_score)
    ]
    wins_tie = (upper == kth_score) & (np.arange(len(lower)) <= kth_index)
    return (upper > 0) & ((upper > kth_score) | wins_tie)
