"""Encode blocks of text into compressed shards of token ids, and decode those shards."""

import json
import re
from collections.abc import Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reelrank.llm.kernels.blocks import (
    Batches,
    binary_array,
    lengths_to_offsets,
    flatten_text_bytes,
    list_array,
    rebatch_by_text_size,
)
from reelrank.llm.kernels.re_pair import Grammar, compress, select_symbol_dtype
from reelrank.llm.kernels.words import hash_spans

SHARDS_SCHEMA = (
    "part INT, offset BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, doc_tokens ARRAY<BIGINT>, "
    "sequence BINARY, rules BINARY, lengths BINARY"
)
DOCUMENTS_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"

MEMO_BYTES, MEMO_SLOT_BITS = 64 << 20, 22
ENTRIES_PER_MOVE = 1 << 16
CHUNKS_PER_CALL = 128


class BytesCache:
    """Bytes-to-bytes cache backed by fixed-size flat arrays, using a quarter of the memory of a dict.

    On a hash collision, the new key replaces the old one. When the cache is full, it retains the entries that
    have had a hit, up to half of all entries, so that long runs do not repeatedly encode common words.
    """

    def __init__(self) -> None:
        self.data = np.zeros(MEMO_BYTES // 2, np.uint8)
        self.bounds = np.zeros(MEMO_BYTES // 16, np.int64)
        self.slots = np.zeros(1 << MEMO_SLOT_BITS, np.int32)
        self.size = 0
        self.reused = np.zeros(len(self.bounds), bool)

    def get(self, keys: pa.Array) -> pa.Array:
        """Return each key's value, or null on a miss. Keys and values are interleaved, so a value's index is never 0."""
        entries = self._entries()
        value_indices = self.slots[self._slots_of(keys)]
        is_hit = pc.equal(
            entries.take(pa.array(value_indices - 1, mask=value_indices == 0)), keys
        )
        hits = pc.if_else(is_hit, value_indices, None)
        self.reused[hits.drop_null().to_numpy()] = True
        return entries.take(hits)

    def add(self, keys: pa.Array, values: pa.Array) -> None:
        if not self._append(keys, values):
            self._keep_reused()
            self._append(keys, values)

    def _append(self, keys: pa.Array, values: pa.Array) -> bool:
        interleaved_indices = np.arange(2 * len(keys)).reshape(2, -1).T.ravel()
        data, offsets = flatten_text_bytes(
            pa.concat_arrays([keys, values]).take(interleaved_indices)
        )
        start = self.bounds[self.size]
        end = self.size + len(offsets)
        if start + len(data) > len(self.data) or end > len(self.bounds):
            return False
        self.data[start : start + len(data)], self.bounds[self.size : end] = (
            data,
            start + offsets,
        )
        self.slots[self._slots_of(keys)], self.size = (
            np.arange(self.size + 1, end - 1, 2),
            end - 1,
        )
        return True

    def _keep_reused(self) -> None:
        """Compact reused entries in place. They are moved in order, so none is overwritten before it is read."""
        entries = self._entries()
        retained_indices = np.flatnonzero(self.reused)[: self.size // 4]
        self.slots[:], self.reused[:], self.size = 0, False, 0
        for start in range(0, len(retained_indices), ENTRIES_PER_MOVE):
            value_indices = retained_indices[start : start + ENTRIES_PER_MOVE]
            self._append(entries.take(value_indices - 1), entries.take(value_indices))

    def _entries(self) -> pa.Array:
        return binary_array(self.data, self.bounds[: self.size + 1])

    @staticmethod
    def _slots_of(keys: pa.Array) -> np.ndarray:
        data, offsets = flatten_text_bytes(keys)
        return hash_spans(data, offsets[:-1], offsets[1:]) >> (64 - MEMO_SLOT_BITS)


class Encoder:
    """Tokenizer wrapper, built from a JSON definition, that appends `end_id` to each text.

    A plain byte-level tokenizer never merges a word with the whitespace or punctuation that follows it.
    Texts are therefore split into chunks at those boundaries and only uncached chunks are tokenized, which
    produces the same ids at a fraction of the cost. Other tokenizers receive whole texts.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self.definition = definition
        self.end_id = end_id
        self.cuts_at_words = _splits_at_word_boundaries(json.loads(definition))
        self.n_ids = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        self.id_type = select_symbol_dtype(self.n_ids)

    @cached_property
    def memo(self) -> BytesCache:
        return BytesCache()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """Length of each token in bytes. A byte-level vocabulary represents each byte as one character."""
        return np.array(
            [
                len(self.tokenizer.id_to_token(token_id) or "")
                for token_id in range(self.n_ids)
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        data, offsets = flatten_text_bytes(texts)
        is_split_point = (
            _word_end_mask(data)
            if self.cuts_at_words
            else np.zeros(len(data) + 1, bool)
        )
        is_split_point[offsets] = True
        split_points = np.flatnonzero(is_split_point)
        chunks = binary_array(data, split_points).dictionary_encode()
        packed, chunk_offsets = flatten_text_bytes(
            self._packed_ids(chunks.dictionary).take(chunks.indices)
        )
        id_offsets = (
            chunk_offsets[np.searchsorted(split_points, offsets)]
            // self.id_type.itemsize
        )
        return (
            np.insert(packed.view(self.id_type), id_offsets[1:], self.end_id),
            np.diff(id_offsets) + 1,
        )

    def _packed_ids(self, chunks: pa.Array) -> pa.Array:
        cached = self.memo.get(chunks)
        misses = chunks.filter(cached.is_null())
        if not len(misses):
            return cached
        encoded = binary_array(
            *(self._tokenize_joined if self.cuts_at_words else self._tokenize)(misses)
        )
        self.memo.add(misses, encoded)
        return pc.replace_with_mask(cached, cached.is_null(), encoded)

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets into them."""
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        ids = [
            np.array(encode([text.decode()])[0].ids, self.id_type)
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))

    def _tokenize_joined(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the same result as `_tokenize` with fewer tokenizer calls.

        Chunks that adjoin at a word boundary are tokenized together, and their ids are then split by byte offset.
        """
        data, offsets = flatten_text_bytes(chunks)
        is_call_boundary = ~_word_end_mask(data)[offsets]
        is_call_boundary[::CHUNKS_PER_CALL] = True
        ids, _ = self._tokenize(binary_array(data, offsets[is_call_boundary]))
        return ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)


def _splits_at_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    may_span_boundary = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search(r"[^!-~]|[.,]", token["content"])
        for token in definition.get("added_tokens", [])
    )
    alters_tokens = any(
        map(
            definition["model"].get,
            ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
        )
    )
    if (
        not is_plain_byte_level
        or may_span_boundary
        or alters_tokens
        or definition.get("normalizer")
    ):
        return False
    return all(byte in definition["model"]["vocab"] for byte in ByteLevel.alphabet())


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Mark each space or line feed after definite non-whitespace, and each comma or period after a lowercase letter."""
    non_whitespace = data > 0x20
    # Non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    non_whitespace[1:] &= data[:-1] != 0xC2
    non_whitespace[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    previous, current = data[:-1], data[1:]
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = non_whitespace[:-1] & ((current == ord(" ")) | (current == ord("\n")))
    mask[1:-1] |= (
        (previous >= ord("a"))
        & (previous <= ord("z"))
        & ((current == ord(",")) | (current == ord(".")))
    )
    return mask


def encode_shards(
    batches: Batches, encoder: Encoder, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Encode the (part, doc_id, text) rows of one partition into SHARDS_SCHEMA batches.

    A shard's offset is the number of token ids that precede it in the partition.
    """
    offset = 0
    for block in rebatch_by_text_size(batches, shard_bytes):
        ids, doc_tokens = encoder.encode(block["text"])
        grammar = compress(ids, encoder.n_ids)
        yield pa.record_batch(
            {
                "part": block["part"][:1],
                "offset": [offset],
                "n_tokens": [len(ids)],
                "doc_ids": list_array(block["doc_id"], [0, len(block)]),
                "doc_tokens": list_array(doc_tokens, [0, len(block)]),
                **{
                    name: [getattr(grammar, name).tobytes()]
                    for name in ("sequence", "rules", "lengths")
                },
            }
        )
        offset += len(ids)


def decode_shards(
    batches: Batches, manifest: dict, start: int, end: int
) -> Iterator[pa.RecordBatch]:
    """Decode shards into DOCUMENTS_SCHEMA batches, limited to positions [start, end) of the global token stream."""
    symbol_dtype = select_symbol_dtype(manifest["n_ids"])
    for shard in (shard for batch in batches for shard in batch.to_struct_array()):
        sequence, rules, lengths = (
            np.frombuffer(shard[name].as_py(), dtype)
            for name, dtype in (
                ("sequence", symbol_dtype),
                ("rules", symbol_dtype),
                ("lengths", "<u4"),
            )
        )
        shard_start = (
            manifest["part_starts"][shard["part"].as_py()] + shard["offset"].as_py()
        )
        offsets = np.clip(
            shard_start + lengths_to_offsets(shard["doc_tokens"].values.to_numpy()),
            start,
            end,
        )
        if offsets[0] < offsets[-1]:
            grammar = Grammar(
                manifest["n_ids"], sequence, rules.reshape(-1, 2), lengths
            )
            ids = binary_array(
                grammar.extract(offsets[0] - shard_start, offsets[-1] - shard_start),
                offsets - offsets[0],
            )
            columns = [
                shard["doc_ids"].values,
                offsets[:-1],
                np.diff(offsets),
                ids.cast(pa.binary()),
            ]
            docs_in_range = np.flatnonzero(np.diff(offsets))
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])[
                docs_in_range[0] : docs_in_range[-1] + 1
            ]
