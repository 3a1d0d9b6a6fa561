"""Soft domain classification of texts, and per-document sampling rates computed by replaying gradient steps."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.kernels.blocks import (
    Batches,
    flatten_text_bytes,
    list_array,
    find_runs,
    rebatch_by_text_size,
)
from reelrank.llm.kernels.ngrams import (
    BLOCK_BYTES,
    FEATURE_BITS,
    N_FEATURES,
    Example,
    NgramVectorizer,
    SparseRows,
)
from reelrank.llm.kernels.words import (
    alphanumeric,
    count_words,
    not_white_space,
    hash_spans,
    find_word_spans,
)

# Word features capture topic and byte n-grams capture style. Word features use the first half of the weights.
NGRAMS = NgramVectorizer(sizes=(4,))
N_WEIGHTS = 2 * N_FEATURES
WORD_STEP, NGRAM_STEP = 5.0, 1.0


def vectorize_words(texts: pa.Array) -> SparseRows:
    """Convert a block of texts to L2-normalized vectors from the counts of hashed words and punctuation runs."""
    data, offsets = flatten_text_bytes(pc.utf8_lower(texts))
    in_word, keys = alphanumeric(data), []
    for token_mask in (in_word, not_white_space(data) & ~in_word):
        starts, ends = find_word_spans(token_mask, offsets)
        row_ids = np.repeat(
            np.arange(len(texts), dtype=np.uint32),
            np.diff(np.searchsorted(starts, offsets)),
        )
        keys.append(
            row_ids << FEATURE_BITS
            | hash_spans(data, starts, ends).astype(np.uint32) % N_FEATURES
        )
    keys = np.sort(np.concatenate(keys))
    starts, counts = find_runs(keys)
    return SparseRows.of_counts(keys[starts], counts, len(texts))


def _extract_features(texts: pa.Array) -> tuple[SparseRows, SparseRows]:
    ngrams = NGRAMS.of_block(texts)
    return vectorize_words(texts), replace(
        ngrams, features=ngrams.features + N_FEATURES
    )


def _iter_examples(table: pa.Table) -> Iterator[Example]:
    for block in rebatch_by_text_size(table.to_batches(), BLOCK_BYTES):
        for words, ngrams in zip(*_extract_features(block["text"])):
            yield tuple(map(np.concatenate, zip(words, ngrams)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_softmax(table: pa.Table, n_domains: int, epochs: int = 4) -> np.ndarray:
    """Fit softmax regression on (label, position, text) rows with AdaGrad and return one row of weights per domain.

    A feature's learning rate for a domain is scaled by how well it discriminates that domain (following Wang
    and Manning, 2012), so that a few informative words outweigh the rest of a long text.
    """
    table = table.sort_by([("position", "ascending"), ("label", "ascending")])
    examples = list(_iter_examples(table))
    labels = table["label"].to_numpy()
    doc_freqs = np.zeros((N_WEIGHTS, n_domains), np.float32)
    for (features, _), label in zip(examples, labels):
        doc_freqs[features, label] += 1
    learning_rates = _squared_log_ratios(
        doc_freqs, np.bincount(labels, minlength=n_domains).astype(np.float32)
    )
    learning_rates *= np.repeat([[WORD_STEP], [NGRAM_STEP]], N_FEATURES, axis=0)
    weights = np.zeros_like(doc_freqs)
    sum_sq_grads = np.full(N_WEIGHTS, 1e-6, np.float32)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(labels)):
            features, values = examples[i]
            errors = _softmax(values @ weights[features])
            errors[labels[i]] -= 1
            sum_sq_grads[features] += values**2 * (errors @ errors)
            weights[features] -= (
                np.outer(values / np.sqrt(sum_sq_grads[features]), errors)
                * learning_rates[features]
            )
    return np.ascontiguousarray(weights.T)


def _squared_log_ratios(
    doc_freqs: np.ndarray,
    n_docs: np.ndarray,
    smoothing: float = 0.002,
    floor: float = 0.1,
) -> np.ndarray:
    """Return the squared log ratio of each feature's relative document frequency in a domain versus all other domains.

    Both counts are first shrunk towards each other by one standard error (0.5 on the square-root scale),
    so a word that appears in a few examples by chance stays at `floor`.
    """

    def iter_log_freq_bounds(
        counts: np.ndarray, totals: np.ndarray
    ) -> Iterator[np.ndarray]:
        for error in (-0.5, 0.5):
            yield np.log(
                np.maximum(np.sqrt(counts) + error, 0) ** 2 / np.maximum(totals, 1)
                + smoothing
            )

    low, high = iter_log_freq_bounds(doc_freqs, n_docs)
    rest_low, rest_high = iter_log_freq_bounds(
        doc_freqs.sum(axis=1, keepdims=True) - doc_freqs, n_docs.sum() - n_docs
    )
    return np.maximum(np.maximum(low - rest_high, rest_low - high).clip(0) ** 2, floor)


def predict_posteriors(
    batches: Batches, weights: np.ndarray, biases: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Classify (doc_id, text) rows and yield (doc_id, n_tokens, posteriors)."""
    for block in rebatch_by_text_size(batches, BLOCK_BYTES):
        words, ngrams = _extract_features(block["text"])
        posteriors = _softmax(
            np.column_stack([words.dot(coefs) + ngrams.dot(coefs) for coefs in weights])
            + biases
        )
        offsets = np.arange(len(block) + 1) * len(weights)
        columns = [
            block["doc_id"],
            count_words(block["text"]),
            list_array(posteriors.ravel(), offsets),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_tokens", "posteriors"])


@dataclass(frozen=True)
class Descent:
    """Accelerated projected gradient descent on the sampling rates, stored as a history of steps.

    A document's gradient is the dot product of its posteriors with a per-domain vector. Only these vectors
    need to be stored: any task can replay them, which avoids rewriting a table of rates.
    """

    n_domains: int
    first_rate: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def after(self, step: np.ndarray) -> "Descent":
        return replace(self, steps=(*self.steps, step))

    def rates(self, posteriors: pa.Array) -> pa.Array:
        return pa.array(self._replay(self._matrix(posteriors))[0])

    def totals(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield a partition's expected token count per domain, at the current and the momentum lookahead rates."""
        current_totals = np.zeros(self.n_domains)
        lookahead_totals = np.zeros(self.n_domains)
        for batch in batches:
            posteriors = self._matrix(batch["posteriors"])
            n_tokens = batch["n_tokens"].to_numpy()
            rates, lookahead_rates = self._replay(posteriors)
            current_totals += (rates * n_tokens) @ posteriors
            lookahead_totals += (lookahead_rates * n_tokens) @ posteriors
        yield pa.record_batch(
            {
                "domain": np.arange(self.n_domains),
                "current": current_totals,
                "ahead": lookahead_totals,
            }
        )

    def _matrix(self, posteriors: pa.Array) -> np.ndarray:
        return posteriors.flatten().to_numpy().reshape(-1, self.n_domains)

    def _replay(self, posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rates = lookahead_rates = np.full(len(posteriors), float(self.first_rate))
        for iteration, step in enumerate(self.steps):
            previous_rates = rates
            rates = np.clip(lookahead_rates - posteriors @ step, 0, self.max_rate)
            lookahead_rates = rates + iteration / (iteration + 3) * (
                rates - previous_rates
            )
        return rates, lookahead_rates
