"""Convert matrices and blocks of rating-matrix cells between Arrow and NumPy."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PACKED_USERS_SCHEMA = "cells BINARY"
PARTIAL_SUMS_SCHEMA = "key BIGINT, sums BINARY"


def to_matrix(vectors: pa.Array | pa.ChunkedArray, rank: int) -> np.ndarray:
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), rank)
    )


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def whole_users(
    batches: Iterable[pa.RecordBatch], batches_per_block: int = 10
) -> Iterator[pa.Table]:
    """Regroup batches sorted by `user_id` into blocks, keeping each user's cells in a single block."""
    pending = []
    for batch in batches:
        user_ids = batch["user_id"].to_numpy()
        last_user_start = int(np.searchsorted(user_ids, user_ids[-1]))
        if last_user_start and len(pending) >= batches_per_block:
            yield pa.Table.from_batches(
                [*pending, batch[:last_user_start]]
            ).combine_chunks()
            pending, batch = [], batch[last_user_start:]
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending).combine_chunks()


def factorize_sorted_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values of the sorted `ids` and each id's index into those values."""
    is_first = np.append(True, ids[1:] != ids[:-1])
    return ids[is_first], np.cumsum(is_first) - 1


def serialize_block(block: pa.Table, compression: str | None = None) -> bytes:
    """Serialize a block to Arrow IPC bytes so that Spark can store and shuffle it as one opaque value."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
        writer.write_table(block)
    return sink.getvalue().to_pybytes()


def deserialize_block(value: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        value.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def pack_users(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"cells": [serialize_block(block, "lz4")]})
        for block in whole_users(batches)
    )


def unpack_users(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    return (deserialize_block(value) for batch in batches for value in batch["cells"])


def partial_sums(keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    """Pack each key's row of doubles into one binary value to avoid per-element overhead in Spark."""
    offsets = np.arange(len(sums) + 1, dtype=np.int32) * (sums.shape[1] * sums.itemsize)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(sums.ravel())]
    return pa.record_batch(
        {"key": keys, "sums": pa.Array.from_buffers(pa.binary(), len(sums), buffers)}
    )


def sum_by_sorted_key(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Aggregate a key-sorted stream of `partial_sums` batches, holding one batch in memory at a time."""
    keys = totals = None
    for batch in batches:
        batch_keys, key_indices = factorize_sorted_ids(batch["key"].to_numpy())
        rows = np.frombuffer(
            b"".join(batch["sums"].to_numpy(zero_copy_only=False))
        ).reshape(len(batch), -1)
        width = rows.shape[1]
        flat_indices = (key_indices[:, None] * width + np.arange(width)).ravel()
        batch_totals = np.bincount(flat_indices, rows.ravel()).reshape(-1, width)
        if keys is not None:
            if keys[-1] == batch_keys[0]:
                batch_totals[0] += totals[-1]
                keys, totals = keys[:-1], totals[:-1]
            yield keys, totals
        keys, totals = batch_keys, batch_totals
    if keys is not None:
        yield keys, totals
