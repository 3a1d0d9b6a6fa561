"""Utilities for rebatching a task's rows into size-bounded blocks and working with their ragged arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Per-row overhead added to the text size, so blocks of empty texts are also bounded.
ROW_BYTES = 64


def rebatch_by_text_size(
    batches: Batches, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each block with the row whose `text` brings its size to `block_bytes`."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + ROW_BYTES
        )
        start = 0
        while (
            end := int(np.searchsorted(offsets, offsets[start] + remaining_bytes))
        ) <= len(batch):
            yield pa.concat_batches([*pending, batch[start:end]])
            pending = []
            remaining_bytes = block_bytes
            start = end
        if start < len(batch):
            pending.append(batch[start:])
            remaining_bytes -= offsets[-1] - offsets[start]
    if pending:
        yield pa.concat_batches(pending)


def rebatch_by_key(
    batches: Batches, key: str, block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `key`, ending each block at the first group boundary at or after `block_rows` rows."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        group_starts = find_run_starts(rows[key].to_numpy())
        start = 0
        while (next_group := np.searchsorted(group_starts, start + block_rows)) < len(
            group_starts
        ):
            yield rows[start : group_starts[next_group]]
            start = group_starts[next_group]
        remainder = rows[start:]
    if remainder is not None and len(remainder):
        yield remainder


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` delimited by `offsets`, without copying the data."""
    byte_offsets = offsets if data.itemsize == 1 else offsets * data.itemsize
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(byte_offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.asarray(offsets, np.int32), values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values, so each output bit depends on every input bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = find_run_starts(values)
    return starts, np.diff(starts, append=len(values))


def sort_with_positions(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative 64-bit keys together with their positions, by key and then by position.

    If both fit in one int64, they are bit-packed and sorted directly, several times faster than an indirect sort.
    """
    position_bits = int(positions.max(initial=0)).bit_length()
    if int(keys.max(initial=0)).bit_length() + position_bits > 63:
        order = np.lexsort((positions, keys))
        return keys[order], positions[order]
    packed = keys << position_bits
    packed |= positions
    packed.sort()
    return packed >> position_bits, packed & ((1 << position_bits) - 1)
