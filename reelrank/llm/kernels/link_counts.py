"""Count each document's near-duplicate links within a cell without materializing the pairs.

Near-duplicates share almost all their shingles, which makes nearly every inverted list long. Each set is
therefore indexed by its *deltas* from the cell's core (the shingles present in most of its sets): missing
core shingles and extra non-core shingles. The overlap of two sets is the core size, minus the number each
is missing, plus their shared deltas. Very similar pairs are resolved from these counts alone, and
DivideSkip verifies the remaining candidates.
"""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reelrank.llm.kernels.blocks import (
    Batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    rebatch_by_key,
)
from reelrank.llm.kernels.divide_skip import divide_skip, required_overlaps

LINK_COUNTS_SCHEMA = "doc_id BIGINT, n_links BIGINT"


class SetDeltas:
    """Each set's deltas from the core, as shingle ids concatenated in `numbers`. Deltas unique to one set are omitted."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray) -> None:
        _, shingle_ids, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        set_ids = offsets_to_segment_ids(lengths_to_offsets(sizes))
        is_core = 2 * counts > len(sizes)
        core = np.flatnonzero(is_core)
        in_core = is_core[shingle_ids]
        is_missing = np.ones((len(sizes), len(core)), bool)
        is_missing[set_ids[in_core], np.searchsorted(core, shingle_ids[in_core])] = (
            False
        )
        missing_rows, missing_cols = np.nonzero(is_missing)
        set_ids = np.append(set_ids[~in_core], missing_rows)
        shingle_ids = np.append(shingle_ids[~in_core], core[missing_cols])
        shared = np.flatnonzero(np.bincount(shingle_ids)[shingle_ids] > 1)
        self.numbers = shingle_ids[shared[np.argsort(set_ids[shared], kind="stable")]]
        self.counts = np.bincount(set_ids[shared], minlength=len(sizes))
        self.n_core = len(core)
        self.n_lacking = is_missing.sum(axis=1)


def count_links_in_cell(cell: pa.RecordBatch, least: Fraction) -> np.ndarray:
    """For each document, sum the `copies` of its neighbours in the cell with a Jaccard similarity of at least `least`.

    Each query document (`asks`) is compared with the indexed documents (`listed`) before it. Pairs whose
    `earlier_leaders` overlap are counted in the shared leader's neighbourhood and skipped here.
    """
    sizes = cell["shingles"].value_lengths().to_numpy().astype(np.int64)
    copies, is_query, is_indexed = (
        np.asarray(cell[name]) for name in ("copies", "asks", "listed")
    )
    deltas = SetDeltas(cell["shingles"].flatten().to_numpy(), sizes)
    earlier_leaders = cell["earlier_leaders"]
    n_links = np.zeros(len(cell), np.int64)
    index = defaultdict(list)
    docs_by_leader = defaultdict(list)
    for document, (start, end) in enumerate(
        pairwise(lengths_to_offsets(deltas.counts))
    ):
        lists = [index[shingle_id] for shingle_id in deltas.numbers[start:end].tolist()]
        leader_groups = [
            docs_by_leader[leader] for leader in earlier_leaders[document].as_py()
        ]
        if is_query[document]:
            base_overlaps = (
                deltas.n_core - deltas.n_lacking - deltas.n_lacking[document]
            )
            min_shared_deltas = (
                required_overlaps(sizes, sizes[document], least) - base_overlaps
            )
            is_candidate = is_indexed & (
                min_shared_deltas <= np.minimum(deltas.counts, len(lists))
            )
            is_candidate[document:] = False
            for group in leader_groups:
                is_candidate[group] = False
            is_linked = is_candidate & (min_shared_deltas <= 0)
            if unverified := np.flatnonzero(is_candidate & ~is_linked).tolist():
                is_linked[
                    list(
                        divide_skip(
                            lists,
                            dict(
                                zip(unverified, min_shared_deltas[unverified].tolist())
                            ),
                        )
                    )
                ] = True
            n_links[document] += copies[is_linked].sum()
            n_links[is_linked] += copies[document]
        if is_indexed[document]:
            for postings in lists + leader_groups:
                postings.append(document)
    return n_links


def count_links(batches: Batches, least: Fraction) -> Iterator[pa.RecordBatch]:
    """Yield each cell's partial link counts as LINK_COUNTS_SCHEMA rows. Input rows must be sorted by `cell`."""
    for cell in rebatch_by_key(batches, "cell", block_rows=1):
        yield pa.record_batch(
            {"doc_id": cell["doc_id"], "n_links": count_links_in_cell(cell, least)}
        )
