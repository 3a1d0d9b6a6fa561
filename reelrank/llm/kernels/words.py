"""Split blocks of UTF-8 text into words, lowercasing ASCII letters only."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.kernels.blocks import (
    binary_array,
    lengths_to_offsets,
    flatten_text_bytes,
    splitmix64,
)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def not_white_space(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of digits, lowercase letters and all non-ASCII bytes."""
    return (
        (data >= 0x80)
        | ((data >= 0x30) & (data <= 0x39))
        | ((data >= 0x61) & (data <= 0x7A))
    )


def find_word_spans(
    in_word: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of word bytes. Runs never cross text boundaries."""
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    n_reads = (ends - starts + 7) >> 3
    read_offsets = lengths_to_offsets(n_reads)
    positions = np.repeat(starts - 8 * read_offsets[:-1], n_reads) + np.arange(
        0, 8 * read_offsets[-1], 8
    )
    remaining = np.repeat(ends, n_reads) - positions
    content = uint64_windows[positions] & LOW_BYTE_MASKS.take(remaining, mode="clip")
    prefix_sums = lengths_to_offsets(
        splitmix64(splitmix64(content) + remaining.view(np.uint64)).view(np.int64)
    )
    return np.diff(prefix_sums[read_offsets]).view(np.uint64)


def split_words(
    texts: pa.Array, is_word_byte=not_white_space
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts and the per-text offsets into it."""
    data, offsets = flatten_text_bytes(pc.ascii_lower(texts))
    in_word = is_word_byte(data)
    starts, ends = find_word_spans(in_word, offsets)
    return binary_array(
        data[in_word], lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)


def count_words(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_text_bytes(texts)
    return np.diff(
        np.searchsorted(find_word_spans(not_white_space(data), offsets)[0], offsets)
    )
