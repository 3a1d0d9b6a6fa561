"""Pure Python reference implementations of the corpus operators, with results keyed by document ID."""

import re
from collections import Counter, defaultdict
from itertools import combinations

from tests.llm.support import find_true_runs


def find_similar_pairs(sets: dict, threshold_pct: int) -> list[tuple]:
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    return [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def jaccard_join(texts: dict, shingle_size: int = 5, threshold_pct: int = 75) -> dict:
    """Return (n_shingles, component_id, n_links) per document, using all-pairs Jaccard similarity."""
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    labels, n_links = {doc_id: doc_id for doc_id in texts}, Counter()
    for a, b in find_similar_pairs(shingles, threshold_pct):
        n_links.update((a, b))
        if labels[a] != labels[b]:
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), labels[doc_id], n_links[doc_id])
        for doc_id in texts
    }


def find_near_duplicate_groups(
    texts: dict, shingle_size: int = 5, threshold_pct: int = 75
) -> dict:
    """Return (n_shingles, component_id) per document, using all-pairs Jaccard similarity."""
    return {
        doc_id: values[:2]
        for doc_id, values in jaccard_join(texts, shingle_size, threshold_pct).items()
    }


def detect_contamination(
    texts: dict, benchmark_items: list[tuple], ngram_size: int = 13
) -> dict:
    """Return (n_words, n_hit, item_ids, spans, contaminated) per document by looking up every word n-gram."""

    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for i in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[words[i : i + ngram_size]].add(
                "" if item_id is None else str(item_id)
            )
    result, lengths = {}, set(map(len, ngram_index))
    for doc_id, text in texts.items():
        words = tokenize(text)
        hit_mask = [False] * len(words)
        matched_ids = set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if words[i : i + length] in ngram_index:
                    hit_mask[i : i + length] = [True] * length
                    matched_ids |= ngram_index[words[i : i + length]]
        result[doc_id] = (
            len(words),
            sum(hit_mask),
            sorted(matched_ids),
            find_true_runs(hit_mask),
            any(hit_mask) and 20 * sum(hit_mask) >= len(hit_mask),
        )
    return result


def without_repeats(texts: dict, window_size: int, keep_first: bool) -> dict:
    """Remove duplicate substrings by indexing every byte window, and return (n_bytes, spans, kept) per document."""
    contents = {doc_id: (text or "").encode() for doc_id, text in sorted(texts.items())}
    window_index = defaultdict(list)
    removal_masks = {
        doc_id: [False] * len(content) for doc_id, content in contents.items()
    }
    for doc_id, content in contents.items():
        for start in range(len(content) - window_size + 1):
            window_index[content[start : start + window_size]].append((doc_id, start))
    for occurrences in window_index.values():
        if len(occurrences) > 1:
            for doc_id, start in occurrences[keep_first:]:
                removal_masks[doc_id][start : start + window_size] = [
                    True
                ] * window_size
    return {
        doc_id: (
            len(mask),
            find_true_runs(mask),
            bytes(
                byte
                for byte, is_removed in zip(contents[doc_id], mask)
                if not is_removed
            ),
        )
        for doc_id, mask in removal_masks.items()
    }
