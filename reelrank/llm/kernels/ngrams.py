"""Vectorize texts into sparse hashed byte n-gram features for linear classifiers."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.kernels.blocks import (
    ROW_BYTES,
    lengths_to_offsets,
    flatten_text_bytes,
    find_runs,
    rebatch_by_text_size,
)

FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS

# Limits the rows per block so that a row index and a feature index pack into 32 bits and the arrays stay in cache.
BLOCK_BYTES = ROW_BYTES << 11

# Very long texts are processed in slices to bound memory usage.
SLICE_BYTES = 1 << 20

GOLDEN_RATIO = np.uint32(0x9E3779B1)
SPACE = ord(" ")
LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else SPACE for byte in range(256)],
    np.uint8,
)

Example = Counts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SparseRows:
    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def of_counts(
        cls, keys: np.ndarray, counts: np.ndarray, n_rows: int
    ) -> "SparseRows":
        """Build rows of sqrt(count / row total). `keys` must be sorted and packed as `row << FEATURE_BITS | feature`."""
        offsets = np.searchsorted(
            keys, np.arange(n_rows + 1, dtype=np.uint32) << FEATURE_BITS
        )
        totals = np.diff(lengths_to_offsets(counts)[offsets]).astype(np.float32)
        frequencies = counts.astype(np.float32) / np.repeat(totals, np.diff(offsets))
        return cls(
            offsets, (keys & (N_FEATURES - 1)).view(np.int32), np.sqrt(frequencies)
        )

    def __iter__(self) -> Iterator[Example]:
        return (
            (self.features[a:b], self.values[a:b])
            for a, b in zip(self.bounds, self.bounds[1:])
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a weight vector."""
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        products = np.zeros(len(self.bounds) - 1)
        products[nonempty_rows] = np.add.reduceat(
            weights.take(self.features) * self.values, self.bounds[nonempty_rows]
        )
        return products


@dataclass(frozen=True)
class NgramVectorizer:
    """A hashing vectorizer for byte n-grams of the given `sizes` (at most 4) over entire lowercased texts.

    Each value is the square root of an n-gram's relative frequency, so every vector has unit L2 norm. With
    `letters_only`, each run of ASCII digits, punctuation and whitespace is collapsed to one space.
    """

    sizes: tuple[int, ...]
    letters_only: bool = False

    def of_block(self, texts: pa.Array) -> SparseRows:
        """Vectorize a block of texts of at most BLOCK_BYTES."""
        data, offsets = self._normalized(texts)
        row_keys = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
        slice_starts = range(0, max(len(data), 1), SLICE_BYTES)
        keys, counts = reduce(
            _merge_counts,
            (
                self._count(data[start:], offsets - start, row_keys)
                for start in slice_starts
            ),
        )
        return SparseRows.of_counts(keys, counts, len(texts))

    def examples(self, table: pa.Table) -> list[Example]:
        """Return the feature vector for each row's `text`."""
        blocks = rebatch_by_text_size(table.to_batches(), BLOCK_BYTES)
        return [example for block in blocks for example in self.of_block(block["text"])]

    def _count(
        self, data: np.ndarray, offsets: np.ndarray, row_keys: np.ndarray
    ) -> Counts:
        """Count the n-grams that start in the first SLICE_BYTES, grouped by packed (row, feature) key."""
        data_u32 = data[: SLICE_BYTES + max(self.sizes) - 1].astype(np.uint32)
        byte_row_keys = np.repeat(
            row_keys[:-1], np.diff(offsets.clip(0, len(data_u32)))
        )
        ngrams, keys = data_u32, []
        for size in range(1, max(self.sizes) + 1):
            if size in self.sizes:
                end_row_keys = byte_row_keys[size - 1 :][:SLICE_BYTES]
                features = ngrams[:SLICE_BYTES] * GOLDEN_RATIO >> (32 - FEATURE_BITS)
                keys.append(
                    (features | end_row_keys)[
                        end_row_keys == byte_row_keys[: len(end_row_keys)]
                    ]
                )
            ngrams = ngrams[:-1] << 8 | data_u32[size:]
        keys = np.sort(np.concatenate(keys))
        starts, counts = find_runs(keys)
        return keys[starts], counts

    def _normalized(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        padded = pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
        )
        data, offsets = flatten_text_bytes(padded)
        if not self.letters_only:
            return data, offsets
        data = LETTERS_ONLY.take(data)
        keep_mask = np.append(data != SPACE, True)
        keep_mask[1:] |= data != SPACE
        keep_mask[offsets] = True
        dropped = np.flatnonzero(~keep_mask)
        return data[keep_mask[:-1]], offsets - np.searchsorted(dropped, offsets)


def _merge_counts(some: Counts, more: Counts) -> Counts:
    keys, counts = map(np.concatenate, zip(some, more))
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts).astype(np.int64)
