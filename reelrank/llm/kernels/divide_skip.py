"""T-occurrence search with DivideSkip (Li, Lu and Lu, 2008): find the documents in at least T inverted lists."""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelrank.llm.kernels.blocks import (
    Batches,
    lengths_to_offsets,
    find_run_starts,
    rebatch_by_key,
)

InvertedList = Sequence[int]

# Cost of a binary search probe relative to one merge step. Determines how many lists are treated as long.
PROBE_COST = 0.0085


def merge_skip(
    lists: Sequence[InvertedList], least: int, candidates: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield (document, occurrences) for each candidate that appears in at least `least` lists.

    `candidates` must be sorted in ascending order. The list heads are kept in a min-heap. If the smallest
    head misses the threshold, so does every document below the `least`-th smallest head, so the lists
    with smaller heads skip ahead by binary search.
    """
    heap = [
        (postings[0], list_idx) for list_idx, postings in enumerate(lists) if postings
    ]
    heapify(heap)
    cursor = 0
    while len(heap) >= least:
        document, popped = heap[0][0], []
        while heap and heap[0][0] == document:
            popped.append(heappop(heap)[1])
        if len(popped) >= least:
            cursor = bisect_left(candidates, document, cursor)
            if cursor < len(candidates) and candidates[cursor] == document:
                yield document, len(popped)
                cursor += 1
        else:
            popped += [heappop(heap)[1] for _ in range(least - 1 - len(popped))]
            cursor = bisect_left(candidates, heap[0][0], cursor)
        if cursor == len(candidates):
            return
        for list_idx in popped:
            postings = lists[list_idx]
            if (head := bisect_left(postings, candidates[cursor])) < len(postings):
                heappush(heap, (postings[head], list_idx))


def divide_skip(
    lists: Sequence[InvertedList], thresholds: Mapping[int, int]
) -> Iterator[int]:
    """Yield, in ascending order, each document in `thresholds` that appears in its required number of lists.

    Only the short lists are merged, with the threshold reduced by the number of long lists. Documents
    that pass this filter are then looked up in the long lists by binary search.
    """
    lists = sorted(lists, key=len)
    min_threshold = min(thresholds.values())
    if len(lists) < min_threshold:
        return
    n_long = min(
        min_threshold - 1,
        int(min_threshold / (PROBE_COST * math.log2(len(lists[-1]) + 1) + 1)),
    )
    short_lists = lists[: len(lists) - n_long]
    long_lists = lists[len(lists) - n_long :]
    for document, occurrences in merge_skip(
        short_lists, min_threshold - n_long, sorted(thresholds)
    ):
        misses_left = occurrences + n_long - thresholds[document]
        for postings in long_lists:
            if misses_left < 0:
                break
            position = bisect_left(postings, document)
            if position == len(postings) or postings[position] != document:
                misses_left -= 1
        if misses_left >= 0:
            yield document


def required_overlaps(
    sizes: np.ndarray, query_size: int, least: Fraction
) -> np.ndarray:
    """Return the overlap that sets of `sizes` need with a set of `query_size` to reach Jaccard similarity `least`."""
    return -(
        -least.numerator * (sizes + query_size) // (least.numerator + least.denominator)
    )


def cluster_cell(
    shingles: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    is_query: np.ndarray,
    is_indexed: np.ndarray,
    least: Fraction,
) -> np.ndarray:
    """Return a cell's cluster labels after merging documents with a Jaccard similarity of at least `least`.

    Merged clusters take their smallest label. Documents are processed in order: each probes the inverted
    lists of its shingles if `is_query` is set, and is then added to them if `is_indexed` is set. Candidates
    already in the same cluster are skipped, since another link would be redundant.
    """
    labels = labels.copy()
    offsets = lengths_to_offsets(sizes)
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    shared = np.flatnonzero(counts[shingle_ids] > 1)
    shingle_ids, offsets = shingle_ids[shared], np.searchsorted(shared, offsets)
    n_shared = np.diff(offsets)
    index = defaultdict(list)
    for document, (start, end) in enumerate(pairwise(offsets)):
        lists = [index[shingle_id] for shingle_id in shingle_ids[start:end].tolist()]
        if is_query[document]:
            min_overlaps = required_overlaps(sizes, sizes[document], least)
            is_candidate = is_indexed & (
                min_overlaps <= np.minimum(n_shared, n_shared[document])
            )
            candidates = np.flatnonzero(is_candidate[:document])
            while len(candidates := candidates[labels[candidates] != labels[document]]):
                match = next(
                    divide_skip(
                        lists,
                        dict(
                            zip(candidates.tolist(), min_overlaps[candidates].tolist())
                        ),
                    ),
                    None,
                )
                if match is None:
                    break
                low, high = sorted((labels[match], labels[document]))
                labels[labels == high] = low
                candidates = candidates[candidates > match]
        if is_indexed[document]:
            for postings in lists:
                postings.append(document)
    return labels


def join_cells(batches: Batches, least: Fraction) -> Iterator[pa.RecordBatch]:
    """Yield a (high, low) edge for each label linked to a lower one. Input rows must be sorted by `cell`."""
    for block in rebatch_by_key(batches, "cell", block_rows=256):
        shingles, sizes = (
            block["shingles"].flatten().to_numpy(),
            block["shingles"].value_lengths().to_numpy(),
        )
        columns = [
            sizes.astype(np.int64),
            *(np.asarray(block[name]) for name in ("label", "asks", "listed")),
        ]
        offsets, cells = lengths_to_offsets(sizes), pairwise(
            [*find_run_starts(block["cell"].to_numpy()), len(block)]
        )
        cell_labels = [
            cluster_cell(
                shingles[offsets[a] : offsets[b]], *(col[a:b] for col in columns), least
            )
            for a, b in cells
        ]
        old_labels = block["label"].to_numpy()
        new_labels = np.concatenate(cell_labels)
        yield pa.record_batch(
            {
                "high": old_labels[old_labels != new_labels],
                "low": new_labels[old_labels != new_labels],
            }
        )
