"""Split texts into content-defined chunks so identical byte windows always fall in chunks with the same key.

A window's anchor is its minimizer: the substring, about a third of the window's length, with the lowest
hash. It depends only on the window's content. A chunk is a run of consecutive windows that share an anchor.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from reelrank.llm.kernels.blocks import (
    Batches,
    flatten_text_bytes,
    find_run_starts,
    splitmix64,
    rebatch_by_text_size,
)

BLOCK_BYTES = 4 << 20

# Process windows in batches so the working arrays fit in the CPU cache regardless of text length.
WINDOWS_PER_BATCH = 1 << 16

# `lead` is the anchor's offset in the chunk. In periodic text, one row encodes `copies` consecutive identical chunks.
CHUNK_LOCATIONS_SCHEMA = "doc_id BIGINT, key BIGINT, start BIGINT, n_windows BIGINT, lead BIGINT, copies BIGINT"


def locate_chunks(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Yield CHUNK_LOCATIONS_SCHEMA batches for (doc_id, text) rows. Each window belongs to exactly one chunk."""
    for block in rebatch_by_text_size(batches, BLOCK_BYTES):
        data, offsets = flatten_text_bytes(block["text"])
        results = []
        for start in range(0, len(data) - window + 1, WINDOWS_PER_BATCH):
            results.append(
                _compute_chunks(
                    data[start : start + WINDOWS_PER_BATCH + window - 1],
                    offsets - start,
                    window,
                )
            )
        if results:
            doc_indices, *columns = map(np.concatenate, zip(*results))
            names = ["doc_id", "key", "start", "n_windows", "lead", "copies"]
            yield pa.record_batch([block["doc_id"].take(doc_indices), *columns], names)


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * np.uint32(0x9E3779B1) + right) * np.uint32(0x85EBCA6B)
    return mixed ^ mixed >> 15


def _compute_chunks(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    anchor_bytes = max(8, window // 24 * 8)
    hashes = _rolling_reduce(data.astype(np.uint32), anchor_bytes, _combine_hashes)
    minimizers = _rolling_reduce(
        hashes.astype(np.int64) << 31 | np.arange(len(hashes)),
        window - anchor_bytes + 1,
        np.minimum,
    )

    # Also split chunks at document boundaries and where windows start to cross them.
    batch_offsets = offsets[
        np.searchsorted(offsets, 0) : np.searchsorted(offsets, len(data))
    ]
    boundaries = np.unique(
        np.concatenate(
            [
                find_run_starts(minimizers),
                batch_offsets,
                batch_offsets - window + 1,
                [len(data)],
            ]
        ).clip(0, len(minimizers))
    )
    doc_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    within_doc = boundaries[:-1] + window <= offsets[doc_indices + 1]
    doc_indices = doc_indices[within_doc]
    starts = boundaries[:-1][within_doc]
    sizes = np.diff(boundaries)[within_doc]
    anchors = minimizers[starts] & (2**31 - 1)
    words = sliding_window_view(data, anchor_bytes)[anchors].view("<u8")
    keys = (
        splitmix64(words + splitmix64(np.arange(words.shape[1], dtype=np.uint64)))
        .sum(axis=1)
        .view(np.int64)
    )

    is_repeat = np.zeros(len(starts), bool)
    text = data.tobytes()
    candidates = 1 + np.flatnonzero(
        (np.diff(keys) == 0) & (np.diff(sizes) == 0) & (np.diff(doc_indices) == 0)
    )
    is_repeat[candidates] = [
        text[start - size : start + window - 1]
        == text[start : start + size + window - 1]
        for start, size in zip(starts[candidates].tolist(), sizes[candidates].tolist())
    ]
    run_starts = np.flatnonzero(~is_repeat)
    columns = doc_indices, keys, starts - offsets[doc_indices], sizes, anchors - starts
    return *(column[run_starts] for column in columns), np.diff(
        run_starts, append=len(starts)
    )


def extract_chunks(batches: Batches, window: int) -> Iterator[pa.RecordBatch]:
    """Expand (doc_id, text, places) rows into one (doc_id, key, start, lead, copies, crowded, text) row per chunk."""
    for block in rebatch_by_text_size(batches, BLOCK_BYTES):
        data, offsets = flatten_text_bytes(block["text"])
        locations, doc_indices = (
            block["places"].flatten(),
            block["places"].value_parent_indices().to_numpy(),
        )
        starts, text = (
            offsets[doc_indices] + locations.field("start").to_numpy(),
            data.tobytes(),
        )
        ends = starts + locations.field("n_windows").to_numpy() + window - 1
        chunks = pa.array(
            [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.binary(),
        )
        columns = {
            name: locations.field(name)
            for name in ("key", "start", "lead", "copies", "crowded")
        }
        yield pa.record_batch(
            {"doc_id": block["doc_id"].take(doc_indices), **columns, "text": chunks}
        )
