"""Build sets of 64-bit word shingle hashes and count the shingles unique to each document."""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.kernels.blocks import (
    Batches,
    lengths_to_offsets,
    flatten_text_bytes,
    list_array,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_starts,
    find_runs,
    splitmix64,
    rebatch_by_text_size,
)
from reelrank.llm.kernels.words import not_white_space, hash_spans, find_word_spans

BLOCK_BYTES = 2 << 20

SHINGLE_SETS_SCHEMA = (
    "doc_id BIGINT, n_shingles BIGINT, digest BINARY, shingles ARRAY<BIGINT>"
)
UNIQUE_COUNTS_SCHEMA = "doc_id BIGINT, n_shingles BIGINT, n_unique BIGINT"

# Each bucket's values are packed into arrays, which Spark shuffles without processing individual elements.
BUCKET_COUNTS_SCHEMA = "bucket INT, doc_ids ARRAY<BIGINT>, n_shingles ARRAY<BIGINT>, n_unique ARRAY<BIGINT>"
SHINGLE_BUCKETS_SCHEMA = f"{BUCKET_COUNTS_SCHEMA}, alone ARRAY<BIGINT>, owners ARRAY<BIGINT>, common ARRAY<BIGINT>"


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and each text's offsets into those hashes."""
    data, offsets = flatten_text_bytes(pc.ascii_lower(texts))
    starts, ends = find_word_spans(not_white_space(data), offsets)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingles as one flat array, along with the set offsets.

    A text with fewer than `width` words is padded to one shingle; a text with no words has none.
    """
    word_hashes, word_offsets = hash_words(texts)
    n_words = np.diff(word_offsets)
    padded_starts = word_offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(word_hashes) + width * (len(texts) + 1), np.uint64)
    padded[concat_ranges(padded_starts, n_words)] = word_hashes
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes += padded[shift : shift - width]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    shingles = window_hashes[concat_ranges(padded_starts, counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], offsets - np.searchsorted(
        np.flatnonzero(~is_new), offsets
    )


def build_shingle_set_rows(batches: Batches, width: int) -> Iterator[pa.RecordBatch]:
    """Convert (doc_id, text) rows to SHINGLE_SETS_SCHEMA rows. Equal sets have equal digests."""
    for block in rebatch_by_text_size(batches, BLOCK_BYTES):
        shingles, offsets = build_shingle_sets(block["text"], width)
        digests = [
            hashlib.blake2b(shingles[start:end], digest_size=16).digest()
            for start, end in pairwise(offsets)
        ]
        columns = [
            block["doc_id"],
            np.diff(offsets),
            digests,
            list_array(shingles.view(np.int64), offsets),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_shingles", "digest", "shingles"])


def bucket_shingles(
    batches: Batches, width: int, sample_fraction: float, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Range-partition the shingles in the lowest `sample_fraction` of the hash space, deduplicating within each block.

    Shingles unique within their block go in `alone`, with their doc_id in `owners`; the rest go in `common`.
    Each document's total and block-unique shingle counts are emitted too, so the texts are scanned only once.
    """
    bucket_width = np.uint64(min(int(sample_fraction * 2**64) // n_buckets, 2**64 - 1))
    for block in rebatch_by_text_size(batches, BLOCK_BYTES):
        shingles, offsets = build_shingle_sets(block["text"], width)
        doc_ids = block["doc_id"].to_numpy()
        sampled_idx = np.flatnonzero(shingles // bucket_width < n_buckets)
        sampled_idx = sampled_idx[np.argsort(shingles[sampled_idx])]
        starts, counts = find_runs(shingles[sampled_idx])
        unique_idx = sampled_idx[starts[counts == 1]]
        shared_idx = sampled_idx[starts[counts > 1]]
        row_ids = offsets_to_segment_ids(offsets)[unique_idx]
        doc_buckets = _doc_buckets(doc_ids, n_buckets)
        shingle_buckets = shingles[unique_idx] // bucket_width
        yield _group_by_bucket(
            doc_ids=(doc_ids, doc_buckets),
            n_shingles=(np.diff(offsets), doc_buckets),
            n_unique=(np.bincount(row_ids, minlength=len(block)), doc_buckets),
            alone=(shingles[unique_idx], shingle_buckets),
            owners=(doc_ids[row_ids], shingle_buckets),
            common=(shingles[shared_idx], shingles[shared_idx] // bucket_width),
        )


def count_unique_in_bucket(
    batches: Batches, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Convert one bucket of SHINGLE_BUCKETS_SCHEMA rows to partial counts in BUCKET_COUNTS_SCHEMA.

    A block-unique shingle that also occurs in another block is subtracted from its document's unique count.
    """
    for (
        doc_ids,
        n_shingles,
        n_unique,
        block_unique,
        source_doc_ids,
        shared,
    ) in _concat_bucket_lists(batches):
        shingles = np.concatenate([block_unique, shared])
        order = np.argsort(shingles)
        _, counts = find_runs(shingles[order])
        duplicates = order[np.repeat(counts > 1, counts)]
        affected_ids, n_duplicates = np.unique(
            source_doc_ids[duplicates[duplicates < len(block_unique)]],
            return_counts=True,
        )
        doc_buckets = _doc_buckets(np.append(doc_ids, affected_ids), n_buckets)
        yield _group_by_bucket(
            doc_ids=(np.append(doc_ids, affected_ids), doc_buckets),
            n_shingles=(
                np.append(n_shingles, np.zeros_like(n_duplicates)),
                doc_buckets,
            ),
            n_unique=(np.append(n_unique, -n_duplicates), doc_buckets),
        )


def add_tallies(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Sum one bucket of BUCKET_COUNTS_SCHEMA partial counts by document into UNIQUE_COUNTS_SCHEMA rows."""
    for doc_ids, *partial_counts in _concat_bucket_lists(batches):
        unique_doc_ids, inverse = np.unique(doc_ids, return_inverse=True)
        sums = (
            np.bincount(inverse, counts).astype(np.int64) for counts in partial_counts
        )
        yield pa.record_batch(
            [unique_doc_ids, *sums], ["doc_id", "n_shingles", "n_unique"]
        )


def _doc_buckets(doc_ids: np.ndarray, n_buckets: int) -> np.ndarray:
    return splitmix64(doc_ids.view(np.uint64)) % np.uint64(n_buckets)


def _group_by_bucket(**columns: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
    """Group columns given as (values, bucket ids) into one row of lists per bucket."""
    buckets = np.unique(
        np.concatenate([ids[find_run_starts(ids)] for _, ids in columns.values()])
    )
    list_columns = {}
    for name, (values, bucket_ids) in columns.items():
        order = np.argsort(bucket_ids, kind="stable")
        offsets = np.append(np.searchsorted(bucket_ids[order], buckets), len(values))
        list_columns[name] = list_array(values[order].view(np.int64), offsets)
    return pa.record_batch({"bucket": buckets.astype(np.int32), **list_columns})


def _concat_bucket_lists(batches: Batches) -> Iterator[list[np.ndarray]]:
    """Flatten each list column of a single-bucket partition. Yield nothing if there are no batches."""
    if all_batches := list(batches):
        yield [
            pc.list_flatten(column).to_numpy()
            for column in pa.Table.from_batches(all_batches).columns[1:]
        ]
