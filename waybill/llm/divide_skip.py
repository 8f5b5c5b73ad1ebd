"""T-occurrence search with DivideSkip (Li, Lu and Lu, 2008) over the inverted index of one block of sets."""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence

import numpy as np

from waybill.llm.arrays import find_run_offsets, offsets_to_segment_ids

# The paper's coefficient for the cost of probing a long posting list relative to merging it.
_PROBE_COST = 0.0085


def merge_skip(
    posting_lists: Sequence[Sequence[int]],
    min_occurrences: int,
    next_candidate: Callable[[int], int | None],
) -> Iterator[tuple[int, int]]:
    """Yield ``(record, count)`` for each candidate in at least ``min_occurrences`` sorted posting lists.

    A min-heap holds the head of each list. If the smallest record misses the threshold, so does every
    record below the ``min_occurrences``-th head, so the preceding lists skip to that head by binary
    search. Non-candidates are skipped too: ``next_candidate`` returns the first candidate at or after
    a given record, or None if there is none.
    """
    heap = [(postings[0], list_id) for list_id, postings in enumerate(posting_lists)]
    heapq.heapify(heap)
    while len(heap) >= min_occurrences:
        record = heap[0][0]
        popped = []
        while heap and heap[0][0] == record:
            popped.append(heapq.heappop(heap)[1])
        if len(popped) >= min_occurrences:
            if next_candidate(record) == record:
                yield record, len(popped)
            target = next_candidate(record + 1)
        else:
            popped += [
                heapq.heappop(heap)[1] for _ in range(min_occurrences - 1 - len(popped))
            ]
            target = next_candidate(heap[0][0])
        if target is None:
            return
        for list_id in popped:
            postings = posting_lists[list_id]
            if (position := bisect_left(postings, target)) < len(postings):
                heapq.heappush(heap, (postings[position], list_id))


class InvertedIndex:
    """Maps each token to a sorted posting list of the records (set indices) that contain it."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        order = np.argsort(tokens, kind="stable")
        self.count = len(offsets) - 1
        self.records = offsets_to_segment_ids(offsets)[order]
        self.list_bounds = find_run_offsets(tokens[order])
        self.tokens = tokens[order[self.list_bounds[:-1]]]
        # Flatten the posting lists into one sorted array so a single call can binary search many of them.
        self.entries = (
            offsets_to_segment_ids(self.list_bounds) * self.count + self.records
        )

    def _lists_of(self, tokens: np.ndarray) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        list_ids = indices[self.tokens[indices] == tokens]
        return list_ids[
            np.argsort(self.list_bounds[list_ids + 1] - self.list_bounds[list_ids])
        ]

    def _probe(self, list_ids: np.ndarray, record: int) -> int:
        entries = list_ids * self.count + record
        return np.count_nonzero(
            self.entries.take(np.searchsorted(self.entries, entries), mode="clip")
            == entries
        )

    def search(
        self, tokens: np.ndarray, required: np.ndarray, candidate_mask: np.ndarray
    ) -> Iterator[int]:
        """Yield the candidate records that contain at least their ``required`` number (1 or more) of tokens.

        Only the short posting lists are merged. The long lists are probed just for records that occur
        often enough in the short ones. The caller may clear entries in ``candidate_mask`` while
        iterating over the results.
        """
        list_ids = self._lists_of(tokens)
        candidate_mask &= required <= len(list_ids)
        if not candidate_mask.any():
            return
        min_required = int(required[candidate_mask].min())
        starts = self.list_bounds[list_ids]
        ends = self.list_bounds[list_ids + 1]
        num_long = min(
            int(min_required / (_PROBE_COST * math.log2(ends[-1] - starts[-1]) + 1)),
            min_required - 1,
        )
        num_short = len(list_ids) - num_long
        postings = memoryview(self.records)
        short_lists = [
            postings[start:end]
            for start, end in zip(
                starts[:num_short].tolist(), ends[:num_short].tolist()
            )
        ]

        def next_candidate(record: int) -> int | None:
            remaining = candidate_mask[record:]
            return record + int(remaining.argmax()) if remaining.any() else None

        for record, occurrences in merge_skip(
            short_lists, min_required - num_long, next_candidate
        ):
            if (
                occurrences + self._probe(list_ids[num_short:], record)
                >= required[record]
            ):
                yield record
