"""Top-k retrieval within one index shard, using range-maximum queries on its posting lists.

A sparse table (Bender and Farach-Colton, 2000) returns the maximum impact in any range of a posting list with two
lookups. Summed over the query terms, these maxima give an upper bound on the score of every document in an interval.
The search takes the intervals with the highest bounds, splits each at the document with the highest weighted impact,
scores that document exactly, and recomputes the bounds on both sides. It stops when no bound can beat the k-th best
score.
"""

from typing import NamedTuple

import numpy as np

from closecast.hashing import mix64
from closecast.llm.words import counts_to_offsets

DOC_INDEX_BITS = 16
MAX_DOCUMENTS = 2**DOC_INDEX_BITS - 1

# Each step splits a batch of the highest-bound intervals, sized so that intervals times query terms is about this.
TERMS_PER_STEP = 4096


class Leaders(NamedTuple):
    """A query's current top-k documents, best first, and the number of documents `scored` so far."""

    doc_ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0, np.int64)
    scored: int = 0

    def joined_by(self, doc_ids: np.ndarray, scores: np.ndarray, k: int) -> "Leaders":
        all_ids = np.concatenate([self.doc_ids, doc_ids])
        all_scores = np.concatenate([self.scores, scores])
        top_indices = np.lexsort((all_ids, -all_scores))[:k]
        return Leaders(
            all_ids[top_indices], all_scores[top_indices], self.scored + len(scores)
        )

    def would_admit(
        self, doc_ids: np.ndarray, scores: np.ndarray, k: int
    ) -> np.ndarray:
        if len(self.scores) < k:
            return scores > 0
        return (scores > self.scores[-1]) | (
            (scores == self.scores[-1]) & (doc_ids < self.doc_ids[-1])
        )


class ImpactLists:
    """A shard's ascending `doc_ids` and a subset of its posting lists, concatenated longest first.

    Each posting has an index into `doc_ids` (`places`), ascending within its list, and an impact below 2^31.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        sizes: np.ndarray,
        places: np.ndarray,
        impacts: np.ndarray,
    ) -> None:
        self._doc_ids = doc_ids
        self._keys = np.repeat(np.arange(len(sizes)) << DOC_INDEX_BITS, sizes) | places

        # Break impact ties by hash, so a run of duplicates is split in its interior rather than always at one end.
        tie_breakers = (
            mix64(places.astype(np.uint64)) >> np.uint64(64 - DOC_INDEX_BITS)
        ).view(np.int64)
        levels = [
            np.append(
                (impacts << DOC_INDEX_BITS | tie_breakers) << DOC_INDEX_BITS | places, 0
            )
        ]
        # Level j holds the maxima of 2^j consecutive postings, for lists with at least that many postings.
        while num_postings := int(sizes[sizes >= 2 ** len(levels)].sum()):
            half = 2 ** (len(levels) - 1)
            levels.append(
                np.maximum(
                    levels[-1][: num_postings - 2 * half + 1],
                    levels[-1][half : num_postings - half + 1],
                )
            )
        self._table = np.concatenate(levels)
        level_by_length = np.log2(np.arange(sizes.max(initial=0) + 1).clip(1)).astype(
            np.int64
        )
        self._level_start = counts_to_offsets([len(level) for level in levels])[
            level_by_length
        ]
        self._reach = 1 << level_by_length

    def search(
        self,
        list_indices: np.ndarray,
        weights: np.ndarray,
        k: int,
        top_k: Leaders = Leaders(),
    ) -> Leaders:
        """Merge this shard's best documents into `top_k`, scoring by the sum of the given lists' weighted impacts."""
        batch_size = max(TERMS_PER_STEP // len(list_indices), 1)
        queue = self._intervals(
            list_indices, weights, np.array([[0, len(self._doc_ids)]])
        )[:, 0]
        while True:
            start, _, _, upper_bound = queue
            queue = queue[
                :,
                top_k.would_admit(
                    self._doc_ids.take(start, mode="clip"), upper_bound, k
                ),
            ]
            if not queue.size:
                return top_k
            queue = queue[:, np.argsort(-queue[-1])]
            start, end, pivot, _ = queue[:, np.argsort(queue[0, :batch_size])]
            subintervals = self._intervals(
                list_indices, weights, np.column_stack([start, pivot, pivot + 1, end])
            )
            # The middle subinterval holds only the pivot document, so its upper bound is the exact score.
            top_k = top_k.joined_by(self._doc_ids[pivot], subintervals[-1, :, 1], k)
            queue = np.hstack(
                [queue[:, batch_size:], subintervals[:, :, 0], subintervals[:, :, 2]]
            )

    def maxima(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum impact (0 if empty) and its document index for each range within a posting list."""
        length = right - left
        level_start = self._level_start[length]
        packed_max = np.maximum(
            self._table[level_start + left],
            self._table[level_start + right - self._reach[length]],
        )
        return (packed_max >> 2 * DOC_INDEX_BITS) * (
            length > 0
        ), packed_max & MAX_DOCUMENTS

    def _intervals(
        self, list_indices: np.ndarray, weights: np.ndarray, edges: np.ndarray
    ) -> np.ndarray:
        """Return the start, end, pivot and upper bound of the intervals between document indices in each `edges` row."""
        posting_offsets = self._keys.searchsorted(
            list_indices[:, None, None] << DOC_INDEX_BITS | edges
        )
        impacts, doc_indices = self.maxima(
            posting_offsets[:, :, :-1], posting_offsets[:, :, 1:]
        )
        impacts *= weights[:, None, None]
        pivots = np.take_along_axis(doc_indices, impacts.argmax(axis=0)[None], axis=0)[
            0
        ]
        return np.stack([edges[:, :-1], edges[:, 1:], pivots, impacts.sum(axis=0)])
