"""A word-level FM-index (Ferragina and Manzini, 2000) over one shard of documents."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.kernels.blocks import (
    Batches,
    binary_array,
    lengths_to_offsets,
    flatten_text_bytes,
    list_array,
    concat_ranges,
    find_run_starts,
    find_runs,
    sort_with_positions,
    rebatch_by_text_size,
)
from reelrank.llm.kernels.words import alphanumeric, split_words, find_word_spans

END_OF_SHARD = 0
END_OF_DOCUMENT = 1
FIRST_WORD = 2

# Suffix array sampling interval, in text positions. Locating an occurrence takes fewer steps than this.
SAMPLE_RATE = 32

SHARDS_SCHEMA = (
    "doc_ids ARRAY<BIGINT>, doc_words ARRAY<BIGINT>, vocabulary BINARY, word_lengths BINARY, "
    "wavelet_tree BINARY, sampled_rows BINARY, samples BINARY"
)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be a unique sentinel.

    Each pass re-sorts only the suffixes that are still tied. In prose, few ties remain after four words.
    """
    size = len(symbols)
    suffix_array = np.empty(size, np.int64)
    ranks = np.empty(size, np.int32)
    slots, depth = np.arange(size), 1
    keys, tied = sort_with_positions(symbols.astype(np.int64), slots)
    while len(tied):
        starts, lengths = find_runs(keys)
        group_ranks = np.repeat(slots[starts], lengths)
        suffix_array[slots], ranks[tied] = tied, group_ranks
        unresolved = np.flatnonzero(np.repeat(lengths > 1, lengths))
        slots, tied = slots[unresolved], tied[unresolved]
        keys, tied = sort_with_positions(
            group_ranks[unresolved] * size + ranks[tied + depth], tied
        )
        depth *= 2
    return suffix_array


def pack_bits(bits: np.ndarray) -> bytes:
    """Pack bits into 64-bit words, with at least one padding bit so that rank queries work at the end position."""
    return (
        np.packbits(bits, bitorder="little")
        .tobytes()
        .ljust(8 * (len(bits) // 64 + 1), b"\0")
    )


class BitVector:
    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.ones_before = lengths_to_offsets(np.bitwise_count(words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self.ones_before[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & mask
        )


class WaveletTree:
    """A pointerless wavelet tree, also known as a wavelet matrix, with one bit vector per level.

    Levels partition on the least significant bit first, so the leaves are sorted. Descending with a symbol
    from a position therefore gives the number of smaller symbols plus the symbol's rank at that position.
    """

    def __init__(self, words: np.ndarray, size: int) -> None:
        self.size = size
        self.levels = [BitVector(level) for level in words.reshape(-1, size // 64 + 1)]

    @staticmethod
    def encode(symbols: np.ndarray) -> bytes:
        levels = []
        for level in range(int(symbols.max()).bit_length()):
            is_one = symbols & (1 << level) != 0
            levels.append(pack_bits(is_one))
            symbols = np.concatenate(
                [symbols.compress(~is_one), symbols.compress(is_one)]
            )
        return b"".join(levels)

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf positions reached by following `symbols`, which default to those stored at `positions`."""
        for bit, level in enumerate(self.levels):
            is_one = level.at(positions) if symbols is None else symbols >> bit & 1
            n_ones = level.rank(positions)
            positions = np.where(
                is_one, self.size - level.ones_before[-1] + n_ones, positions - n_ones
            )
        return positions


def index_shards(batches: Batches, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Index (doc_id, text) rows, yielding one SHARDS_SCHEMA row per shard of roughly `shard_bytes`."""
    for block in rebatch_by_text_size(batches, shard_bytes):
        words, offsets = split_words(block["text"], alphanumeric)
        encoded = words.dictionary_encode()
        delimited = np.insert(
            encoded.indices.to_numpy() + FIRST_WORD, offsets[1:], END_OF_DOCUMENT
        )
        symbols = np.append(delimited, np.int32(END_OF_SHARD))
        suffix_array = build_suffix_array(symbols)
        is_sampled = suffix_array.astype(np.uint32) % SAMPLE_RATE == 0
        vocabulary, word_offsets = flatten_text_bytes(encoded.dictionary)
        yield pa.record_batch(
            {
                "doc_ids": list_array(block["doc_id"], [0, len(block)]),
                "doc_words": list_array(np.diff(offsets), [0, len(block)]),
                "vocabulary": [vocabulary.tobytes()],
                "word_lengths": [np.diff(word_offsets).astype("<u4").tobytes()],
                "wavelet_tree": [WaveletTree.encode(symbols[suffix_array - 1])],
                "sampled_rows": [pack_bits(is_sampled)],
                "samples": [suffix_array[is_sampled].astype("<u4").tobytes()],
            }
        )


@dataclass(frozen=True)
class Phrases:
    """Query phrases as slices of `words` (indices into `vocabulary`), each with an end, a length and an item index."""

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @staticmethod
    def of_items(items: pa.Table, window: int) -> "Phrases":
        """Extract all `window`-word n-grams from (item_id, text) rows. A shorter, non-empty text becomes one phrase."""
        words, offsets = split_words(items["text"].combine_chunks(), alphanumeric)
        encoded = words.dictionary_encode()
        lengths = np.minimum(np.diff(offsets), window)
        counts = np.where(lengths > 0, np.diff(offsets) - lengths + 1, 0)
        ends = concat_ranges(offsets[:-1] + lengths, counts)
        item_idx = np.repeat(np.arange(len(items)), counts)
        item_ids = items["item_id"].combine_chunks()
        return Phrases(
            item_ids,
            encoded.dictionary,
            encoded.indices.to_numpy(),
            ends,
            lengths[item_idx],
            item_idx,
        )


class FmIndex:
    """A searchable FM-index deserialized from one shard row."""

    def __init__(self, shard: pa.StructScalar) -> None:
        def read_array(name: str, dtype: str) -> np.ndarray:
            return np.frombuffer(shard[name].as_py(), dtype)

        self.doc_ids = shard["doc_ids"].values
        self.doc_starts = lengths_to_offsets(shard["doc_words"].values.to_numpy() + 1)
        self.vocabulary = binary_array(
            read_array("vocabulary", "u1"),
            lengths_to_offsets(read_array("word_lengths", "<u4")),
        )
        self.transform = WaveletTree(
            read_array("wavelet_tree", "<u8"), int(self.doc_starts[-1]) + 1
        )
        self.sampled = BitVector(read_array("sampled_rows", "<u8"))
        self.samples = read_array("samples", "<u4")

    def search(self, phrases: Phrases) -> np.ndarray:
        """Return the half-open range of suffix array rows matching each phrase, using backward search."""
        shard_word_ids = (
            pc.index_in(phrases.vocabulary, self.vocabulary)
            .fill_null(-1)
            .to_numpy()[phrases.words]
        )
        rows = np.repeat([[0], [self.transform.size]], len(phrases.ends), axis=1)
        active, step = np.arange(len(phrases.ends)), 1
        while len(active):
            word_ids = shard_word_ids[phrases.ends[active] - step]
            rows[:, active[word_ids < 0]] = 0
            active = active[word_ids >= 0]
            word_ids = word_ids[word_ids >= 0]
            rows[:, active] = self.transform.descend(
                rows[:, active], word_ids + FIRST_WORD
            )
            active = active[
                (rows[0, active] < rows[1, active]) & (phrases.lengths[active] > step)
            ]
            step += 1
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by applying the LF mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for steps in range(SAMPLE_RATE):
            is_sampled = self.sampled.at(rows)
            positions[pending[is_sampled]] = (
                self.samples[self.sampled.rank(rows[is_sampled])] + steps
            )
            rows = self.transform.descend(rows[~is_sampled])
            pending = pending[~is_sampled]
        return positions

    def hits(self, phrases: Phrases) -> pa.RecordBatch:
        """Return (doc_id, item_ids, spans) for each matching document. Duplicate phrases are located only once."""
        starts, ends = self.search(phrases)
        matched = np.flatnonzero(starts < ends)
        phrase_keys, matched = sort_with_positions(
            phrases.lengths[matched] * self.transform.size + starts[matched], matched
        )
        group_starts, group_sizes = find_runs(phrase_keys)
        distinct = matched[group_starts]
        counts = (ends - starts)[distinct]
        occurrences = self.locate(concat_ranges(starts[distinct], counts))
        positions, group_ids = sort_with_positions(
            occurrences, np.repeat(np.arange(len(distinct)), counts)
        )
        documents = np.searchsorted(self.doc_starts, positions, side="right") - 1

        max_ends = np.maximum.accumulate(
            positions + phrases.lengths[distinct][group_ids]
        )
        is_start = positions > np.append(-1, max_ends[:-1])
        span_docs = documents[is_start]
        bounds = (
            positions[is_start] - self.doc_starts[span_docs],
            max_ends[np.roll(is_start, -1)] - self.doc_starts[span_docs],
        )
        spans = pa.StructArray.from_arrays(bounds, ["start", "end"])

        documents, group_ids = _distinct_pairs(documents, group_ids)
        items = phrases.items[
            matched[concat_ranges(group_starts[group_ids], group_sizes[group_ids])]
        ]
        documents, items = _distinct_pairs(
            np.repeat(documents, group_sizes[group_ids]), items
        )
        return pa.record_batch(
            {
                "doc_id": self.doc_ids.take(span_docs[find_run_starts(span_docs)]),
                "item_ids": list_array(
                    phrases.item_ids.take(items),
                    [*find_run_starts(documents), len(items)],
                ),
                "spans": list_array(
                    spans, [*find_run_starts(span_docs), len(span_docs)]
                ),
            }
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def search_shards(batches: Batches, phrases: Phrases) -> Iterator[pa.RecordBatch]:
    return (
        FmIndex(shard).hits(phrases)
        for batch in batches
        for shard in batch.to_struct_array()
    )


def cut_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove word spans from each text, from the start of a span's first word to the end of its last."""

    def remove_spans(text: bytes, text_spans: list[dict]) -> bytes:
        starts, ends = find_word_spans(
            alphanumeric(np.frombuffer(text.lower(), np.uint8)), np.array([0])
        )
        cut_ends = [ends[span["end"] - 1] for span in text_spans]
        cut_starts = [starts[span["start"]] for span in text_spans]
        return b"".join(
            text[start:end] for start, end in zip([0, *cut_ends], [*cut_starts, None])
        )

    rows = zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist())
    return pa.array(
        [
            remove_spans(text, text_spans) if text_spans else text
            for text, text_spans in rows
        ],
        pa.string(),
    )
