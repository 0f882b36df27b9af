"""T-occurrence search within one tile of documents using DivideSkip (Li, Lu and Lu, 2008).

Shingles that occur in exactly the same documents share one inverted list, weighted by the number of those shingles.
The overlap of two documents is therefore the total weight of the lists that contain both.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator, Sequence

from postlens.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

WeightedList = tuple[list[int], int]


def merge_skip(
    lists: Sequence[WeightedList], threshold: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(document, weight)`` in document order where the total list weight is at least ``threshold``.

    When the document at the top of the heap misses the threshold, more lists are popped while their total weight
    stays below it. No document before the new top can qualify, so all popped lists skip ahead to it by binary search.
    """
    heap = [
        (postings[0], list_index, 0)
        for list_index, (postings, _) in enumerate(lists)
        if postings
    ]
    heapq.heapify(heap)
    while heap:
        document, weight, popped = heap[0][0], 0, []
        while heap and (
            heap[0][0] == document or weight + lists[heap[0][1]][1] < threshold
        ):
            popped.append(heapq.heappop(heap))
            weight += lists[popped[-1][1]][1]
        if weight >= threshold:
            yield document, weight
        elif not heap:
            return
        target = document + 1 if weight >= threshold else heap[0][0]
        for _, list_index, position in popped:
            postings = lists[list_index][0]
            if (position := bisect_left(postings, target, position)) < len(postings):
                heapq.heappush(heap, (postings[position], list_index, position))


def split_short_and_long_lists(
    lists: Sequence[WeightedList], threshold: int
) -> tuple[list[WeightedList], list[WeightedList]]:
    """Split the inverted lists into short lists to merge and long lists to probe.

    The total weight of the long lists is below ``threshold``, so every match appears in a short list. Each extra
    short list raises the candidate threshold, so more are added as long as the postings to merge at most double.
    """
    sorted_lists = sorted(lists, key=lambda entry: len(entry[0]))
    remaining_weight = sum(weight for _, weight in sorted_lists)
    n_postings = 0
    max_postings = 0
    for n_short, (postings, weight) in enumerate(sorted_lists):
        n_postings += len(postings)
        if remaining_weight >= threshold:
            max_postings = 2 * n_postings
        elif n_postings > max_postings:
            return sorted_lists[:n_short], sorted_lists[n_short:]
        remaining_weight -= weight
    return sorted_lists, []


def probe_lists(lists: Sequence[WeightedList], document: int, slack: int) -> bool:
    """Return whether the total weight of the lists that do not contain ``document`` is at most ``slack``."""
    for postings, weight in lists:
        if slack < 0:
            break
        position = bisect_left(postings, document)
        if position == len(postings) or postings[position] != document:
            slack -= weight
    return slack >= 0


class TileIndex:
    """Inverted index over documents numbered from 0, built from each document's set size, list ids and weights."""

    def __init__(
        self,
        sizes: list[int],
        list_ids: list[list[int]],
        weights: list[list[int]],
        percent: int,
    ) -> None:
        self._sizes = sizes
        self._percent = percent
        self._least_size = min(sizes)
        postings = defaultdict(list)
        for document, document_list_ids in enumerate(list_ids):
            for list_id in document_list_ids:
                postings[list_id].append(document)
        self._postings = postings
        self._list_ids = list_ids
        self._weights = weights

    def _required(self, size: int, other_size: int) -> int:
        """Return the minimum overlap for sets of these sizes to meet the similarity threshold."""
        return -(-self._percent * (size + other_size) // (100 + self._percent))

    def partners(self, document: int) -> Iterator[int]:
        """Yield the other documents whose Jaccard similarity with ``document`` meets the threshold."""
        size = self._sizes[document]
        threshold = max(
            -(-self._percent * size // 100), self._required(size, self._least_size)
        )
        document_lists = zip(
            map(self._postings.get, self._list_ids[document]),
            self._weights[document],
            strict=True,
        )
        short_lists, long_lists = split_short_and_long_lists(
            [entry for entry in document_lists if len(entry[0]) > 1], threshold
        )
        long_weight = sum(weight for _, weight in long_lists)
        for candidate, weight in merge_skip(short_lists, threshold - long_weight):
            if candidate != document and probe_lists(
                long_lists,
                candidate,
                weight + long_weight - self._required(size, self._sizes[candidate]),
            ):
                yield candidate


def find_spanning_links(
    index: TileIndex, group_ids: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield enough links to connect all similar documents, assuming those with the same group id are already connected.

    Documents in the largest component are skipped, and the search for any other document stops once it joins that
    component: its remaining links lead either into that component or to documents that run their own search.
    """
    members_by_group = defaultdict(list)
    component = [members_by_group[group_id] for group_id in group_ids]
    for document, members in enumerate(component):
        members.append(document)
    largest_representative = max(component, key=len)[0]
    pending = deque(range(len(group_ids)))
    skipped = []
    while pending:
        document = pending.popleft()
        neighbors = index.partners(document)
        while (
            component[document] is not component[largest_representative]
            and (neighbor := next(neighbors, None)) is not None
        ):
            smaller, larger = sorted(
                (component[document], component[neighbor]), key=len
            )
            if smaller is not larger:
                yield document, neighbor
                larger.extend(smaller)
                for member in smaller:
                    component[member] = larger
        if component[document] is component[largest_representative]:
            skipped.append(document)
        elif len(component[document]) > len(component[largest_representative]):
            largest_representative = document
            pending.extend(skipped)
            skipped.clear()
