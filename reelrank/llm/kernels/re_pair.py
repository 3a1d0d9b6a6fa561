"""Re-Pair grammar compression (Larsson and Moffat, 1999) of token ids, replacing many pairs per pass."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from reelrank.llm.kernels.blocks import (
    lengths_to_offsets,
    splitmix64,
    sort_with_positions,
)

# A rule is stored as two symbols and a length, so replacing a less frequent pair would not save space.
MIN_COUNT = 5

RULES_PER_PASS = 4096
SLOT_BITS = 18

# Compression stops after a pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.01


def select_symbol_dtype(n_terminals: int) -> np.dtype:
    """Return uint16 if it can hold the terminals plus one pass of rules, otherwise uint32."""
    return np.dtype("<u2" if n_terminals + RULES_PER_PASS <= 1 << 16 else "<u4")


@dataclass(frozen=True)
class Grammar:
    """A compressed `sequence` in which symbol `n_terminals + i` expands to the pair `rules[i]`, covering `lengths[i]` tokens."""

    n_terminals: int
    sequence: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray

    @cached_property
    def symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.n_terminals, np.int64), self.lengths])

    @cached_property
    def bounds(self) -> np.ndarray:
        return lengths_to_offsets(self.symbol_lengths.take(self.sequence))

    def extract(self, start: int, end: int) -> np.ndarray:
        """Decompress the token ids in [start, end), expanding only the symbols that overlap that range."""
        first = np.searchsorted(self.bounds, start, side="right") - 1
        last = np.searchsorted(self.bounds, end)
        base_offset = self.bounds[first]
        token_ids = np.empty(self.bounds[last] - base_offset, "<u4")
        symbols = self.sequence[first:last]
        positions = self.bounds[first:last] - base_offset
        while len(symbols):
            token_ids[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= self.n_terminals)
            (left, right), positions = (
                self.rules.take(symbols[nonterminals] - self.n_terminals, axis=0).T,
                positions[nonterminals],
            )
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions, positions + self.symbol_lengths.take(left)]
            )
        return token_ids[start - base_offset : end - base_offset]


def compress(token_ids: np.ndarray, n_terminals: int) -> Grammar:
    """Repeatedly replace the most frequent pairs with new symbols until the gain is below MIN_GAIN or symbols run out."""
    sequence = token_ids.astype(select_symbol_dtype(n_terminals))
    rules = np.empty((0, 2), sequence.dtype)
    lengths = np.ones(n_terminals, "<u4")
    while len(sequence) > MIN_COUNT and (
        n_free_symbols := np.iinfo(sequence.dtype).max + 1 - len(lengths)
    ):
        positions, ranks = _find_replaceable_pairs(
            sequence, min(n_free_symbols, RULES_PER_PASS)
        )
        is_repeated = np.bincount(ranks, minlength=1) > 1
        replace_mask = is_repeated.take(ranks)
        positions = positions[replace_mask]
        rule_ids = (np.cumsum(is_repeated) - 1).take(ranks[replace_mask])
        rule_positions = np.empty(is_repeated.sum(), np.int64)
        rule_positions[rule_ids] = positions
        pairs = np.column_stack(
            [sequence[rule_positions], sequence[rule_positions + 1]]
        )

        keep_mask = np.ones(len(sequence), bool)
        sequence[positions], keep_mask[1:][positions] = rule_ids + len(lengths), False
        sequence = sequence.compress(keep_mask)
        rules = np.concatenate([rules, pairs])
        lengths = np.append(lengths, lengths[pairs].sum(axis=1, dtype="<u4"))
        if len(positions) < MIN_GAIN * len(keep_mask):
            break
    return Grammar(n_terminals, sequence, rules, lengths[n_terminals:])


def _find_replaceable_pairs(
    sequence: np.ndarray, n_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and 1-based pair ranks of non-overlapping occurrences of the `n_pairs` most frequent pairs.

    When two occurrences overlap, the more frequent pair takes priority. Pairs are counted in a hash table
    without chaining to avoid a sort. On a collision the last pair written keeps the slot, which is usually
    the most frequent one. Evicted pairs are deferred to the next pass, which uses a different hash function.
    """
    bits = 8 * sequence.itemsize
    pair_type = np.dtype(f"u{2 * sequence.itemsize}").type
    pairs = sequence[:-1].astype(pair_type) << bits | sequence[1:]
    multiplier = pair_type(
        int(splitmix64(np.array([len(pairs)], np.uint64))[0]) >> (64 - 2 * bits) | 1
    )
    slots = (pairs * multiplier >> (2 * bits - SLOT_BITS)).astype(np.intp)
    hash_table = np.empty(1 << SLOT_BITS, pair_type)
    hash_table[slots] = pairs
    in_table = hash_table.take(slots) == pairs
    counts = np.bincount(slots, minlength=len(hash_table)) - np.bincount(
        slots.compress(~in_table), minlength=len(hash_table)
    )
    frequent_slots = np.flatnonzero(counts >= MIN_COUNT)
    top_slots = sort_with_positions(counts[frequent_slots], frequent_slots)[1][
        -n_pairs:
    ]
    slot_ranks = np.zeros(len(hash_table), np.uint16)
    slot_ranks[top_slots] = np.arange(1, len(top_slots) + 1)
    ranks = slot_ranks.take(slots) * in_table

    # All ranks are equal within a run of one symbol, so break ties in favour of every second position.
    priorities = np.zeros(len(ranks) + 2, np.uint16)
    priorities[1:-1] = 2 * ranks
    priorities[1:-1:2] += 1
    positions = np.flatnonzero(
        (ranks > 0)
        & (priorities[1:-1] > priorities[:-2])
        & (priorities[1:-1] > priorities[2:])
    )
    return positions, ranks.take(positions)
