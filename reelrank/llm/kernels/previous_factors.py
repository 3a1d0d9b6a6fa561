"""Longest previous factor (LPF) arrays (Crochemore and Ilie, 2008) over blocks of text chunks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from reelrank.llm.kernels.blocks import (
    Batches,
    lengths_to_offsets,
    flatten_text_bytes,
    offsets_to_segment_ids,
    concat_ranges,
    find_runs,
    rebatch_by_key,
)

CHUNKS_PER_BATCH = 512
FIRST_WINDOWS_SCHEMA = "doc_id BIGINT, start BIGINT, end BIGINT, recurs BOOLEAN"


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and longest common prefix (LCP) array, capped at `depth` bytes, of the suffixes at `starts`."""
    prefixes = sliding_window_view(np.append(data, np.uint8(0)), depth + 1)
    sort_keys = pa.Array.from_buffers(
        pa.binary(depth + 1), len(starts), [None, pa.py_buffer(prefixes[starts])]
    )
    order = pc.array_sort_indices(sort_keys).to_numpy().astype(np.int64)
    lcp = np.zeros(len(starts), np.int64)
    for offset in range(0, len(starts), 1024):
        rows = prefixes[starts[order[offset : offset + 1025]]]
        is_mismatch = rows[1:] != rows[:-1]
        is_mismatch[:, depth] = True
        lcp[offset + 1 : offset + 1025] = is_mismatch.argmax(axis=1)
    return order, lcp


def longest_previous_factors(order: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """For each suffix in sorted order, return the length of its longest match with a suffix that starts earlier.

    That match is with the nearest suffix on either side that has a smaller text position.
    """
    left_lengths = _match_with_previous_smaller(order, lcp)
    right_lengths = _match_with_previous_smaller(order[::-1], np.roll(lcp[::-1], 1))
    return np.maximum(left_lengths, right_lengths[::-1])


def _match_with_previous_smaller(order: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the previous smaller entry in `order`, using pointer jumping."""
    previous = np.arange(len(order)) - 1
    match_lens = lcp.copy()
    active = np.flatnonzero(match_lens)
    while len(
        active := active[
            (match_lens[active] > 0) & (order[previous[active]] > order[active])
        ]
    ):
        skipped = previous[active]
        match_lens[active], previous[active] = (
            np.minimum(match_lens[active], match_lens[skipped]),
            previous[skipped],
        )
    return match_lens


def find_first_windows(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Yield a FIRST_WINDOWS_SCHEMA row for each run of first-occurrence windows, flagging those that recur later.

    Input rows are chunks (doc_id, key, start, copies, text) and must be sorted by `key`.
    """
    for block in rebatch_by_key(batches, "key", CHUNKS_PER_BATCH):
        sorted_block = block.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        text_ids = sorted_block["text"].dictionary_encode().indices.to_numpy()
        chunks = sorted_block.take(np.unique(text_ids, return_index=True)[1])
        data, offsets = flatten_text_bytes(chunks["text"])
        n_windows = np.diff(offsets) - window + 1
        chunk_ids = offsets_to_segment_ids(lengths_to_offsets(n_windows))
        starts = concat_ranges(offsets[:-1], n_windows)
        recurs = (np.bincount(text_ids, sorted_block["copies"].to_numpy()) > 1)[
            chunk_ids
        ]
        is_duplicate = np.zeros(len(starts), bool)

        # Windows within a chunk never match each other, so a chunk with a unique key needs no sorting.
        _, key_ids, key_counts = np.unique(
            chunks["key"].to_numpy(), return_inverse=True, return_counts=True
        )
        candidates = np.flatnonzero((key_counts > 1)[key_ids][chunk_ids])
        if len(candidates):
            order, lcp = sort_suffixes(data, starts[candidates], window)
            is_duplicate[candidates[order]] = (
                longest_previous_factors(order, lcp) >= window
            )
            recurs[candidates[order]] |= np.maximum(lcp, np.roll(lcp, -1)) >= window

        run_starts, run_lengths = find_runs(4 * chunk_ids + 2 * is_duplicate + recurs)
        run_starts, run_lengths = (
            run_starts[~is_duplicate[run_starts]],
            run_lengths[~is_duplicate[run_starts]],
        )
        span_starts = (chunks["start"].to_numpy() - offsets[:-1])[
            chunk_ids[run_starts]
        ] + starts[run_starts]
        columns = [
            chunks["doc_id"].take(chunk_ids[run_starts]),
            span_starts,
            span_starts + run_lengths,
            recurs[run_starts],
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "end", "recurs"])
