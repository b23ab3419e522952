"""Top-k retrieval for one query on one shard, using the hybrid algorithm of Fontoura et al. (2011).

Short posting lists are summed term-at-a-time into accumulators. These then act as a single posting list, with a
tight upper bound, in a document-at-a-time MaxScore traversal of the long lists. Partial scores can only increase,
so the top ones provide a high initial threshold and most postings in the long lists are skipped.
"""

import heapq
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

_EXHAUSTED = sys.maxsize


class Postings(NamedTuple):
    """A term's posting list: ascending document IDs, their scores, and the maximum score (``highest``)."""

    documents: np.ndarray
    scores: np.ndarray
    highest: int


class Cursor:
    """Forward-only posting list cursor. Scores are multiplied by ``weight`` and never exceed ``bound``."""

    __slots__ = ("_documents", "_place", "_repeats", "_scores", "bound", "document")

    def __init__(self, postings: Postings, weight: int = 1) -> None:
        self._documents = memoryview(postings.documents)
        self._scores = memoryview(postings.scores)
        self._place, self._repeats = 0, weight
        self.bound, self.document = postings.highest * weight, self._documents[0]

    def take(self, doc_id: int) -> int:
        """Advance past ``doc_id`` and return its score, or 0 if it is not in the posting list."""
        if self.document > doc_id:
            return 0
        doc_ids, score = self._documents, 0
        index = (
            self._place
            if self.document == doc_id
            else bisect_left(doc_ids, doc_id, self._place)
        )
        if index < len(doc_ids) and doc_ids[index] == doc_id:
            score = self._scores[index] * self._repeats
            index += 1
        self._place, self.document = index, (
            doc_ids[index] if index < len(doc_ids) else _EXHAUSTED
        )
        return score


def top_k_documents(
    terms: Sequence[tuple[Postings, int]],
    n_documents: int,
    k: int,
    short_list_fraction: float,
) -> list[tuple[int, int]]:
    """Return up to ``k`` (document ID, score) pairs with positive scores, highest first. Ties go to the lower ID.

    ``terms`` pairs each posting list with the term's frequency in the query. A list is short if it covers at most
    ``short_list_fraction`` of the documents.
    """
    accumulators = np.zeros(n_documents, np.int64)
    cursors = []
    for postings, weight in terms:
        if len(postings.documents) <= short_list_fraction * n_documents:
            accumulators[postings.documents] += postings.scores * weight
        else:
            cursors.append(Cursor(postings, weight))

    doc_ids = np.flatnonzero(accumulators)
    partial_scores = accumulators[doc_ids]
    threshold = (
        int(np.partition(partial_scores, -k)[-k]) - 1 if len(partial_scores) >= k else 0
    )
    if len(partial_scores):
        is_candidate = (
            partial_scores + sum(cursor.bound for cursor in cursors) > threshold
        )
        cursors.append(
            Cursor(
                Postings(
                    doc_ids[is_candidate],
                    partial_scores[is_candidate],
                    int(partial_scores.max()),
                )
            )
        )
    return _max_score_search(cursors, k, threshold)


def _max_score_search(
    cursors: list[Cursor], k: int, threshold: int
) -> list[tuple[int, int]]:
    """Return the top ``k`` documents that score above ``threshold``, using MaxScore.

    The lists with the lowest upper bounds are non-essential: they cannot exceed the threshold on their own. Only
    essential lists produce candidates, which are looked up in the rest while they can still exceed the threshold.
    """
    cursors = sorted(cursors, key=lambda cursor: cursor.bound)
    cumulative_bounds = list(accumulate(cursor.bound for cursor in cursors))
    heap = []
    while essential := cursors[bisect_right(cumulative_bounds, threshold) :]:
        if (doc_id := min(cursor.document for cursor in essential)) == _EXHAUSTED:
            break
        score = sum(cursor.take(doc_id) for cursor in essential)
        for index in reversed(range(len(cursors) - len(essential))):
            if score + cumulative_bounds[index] <= threshold:
                break
            score += cursors[index].take(doc_id)
        if score > threshold:
            (heapq.heappush if len(heap) < k else heapq.heapreplace)(
                heap, (score, -doc_id)
            )
            if len(heap) == k:
                threshold = heap[0][0]
    return [(-negated_id, score) for score, negated_id in sorted(heap, reverse=True)]
