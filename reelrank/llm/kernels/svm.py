"""Linear SVMs and two-level one-vs-one voting for language identification."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.kernels.blocks import rebatch_by_text_size
from reelrank.llm.kernels.ngrams import (
    BLOCK_BYTES,
    N_FEATURES,
    Example,
    NgramVectorizer,
    SparseRows,
)

VECTORIZER = NgramVectorizer(sizes=(2, 4), letters_only=True)
UNDETERMINED = "und"

# Group key for the family-level classifiers. Language-level classifiers use their family's name.
ALL_FAMILIES = ""

# Sigmoid slope that maps a margin to a confidence: 0.5 on the decision boundary and 0.998 at a margin of 1.
STEEPNESS = 6.0


def fit_svm(
    examples: Sequence[Example], signs: np.ndarray, cost: float, epochs: int = 10
) -> np.ndarray:
    """Fit weights that minimise the squared hinge loss, using dual coordinate descent (Hsieh et al., 2008).

    Class weights are balanced, so both classes contribute equally regardless of their size.
    """
    weights = np.zeros(N_FEATURES)
    duals = np.zeros(len(signs))
    rng = np.random.default_rng(0)
    ridge_terms = np.where(signs > 0, np.mean(signs > 0), np.mean(signs < 0)) / cost
    for _ in range(epochs):
        for i in rng.permutation(len(signs)):
            features, values = examples[i]
            gradient = (
                signs[i] * (weights[features] @ values) - 1 + ridge_terms[i] * duals[i]
            )
            step = max(-duals[i], -gradient / (1 + ridge_terms[i]))
            if step:
                duals[i] += step
                weights[features] += step * signs[i] * values
    return weights.astype(np.float32)


def fit_pairwise_svm(rows: pa.Table, cost: float) -> pa.Table:
    """Fit the SVM for one class pair from its (duel, sign, label, position, text) rows."""
    rows = rows.sort_by([("position", "ascending"), ("label", "ascending")])
    weights = fit_svm(VECTORIZER.examples(rows), rows["sign"].to_numpy(), cost)
    return pa.table({"duel": rows["duel"][:1], "weights": [weights.tobytes()]})


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical language classifier.

    `families` maps each family to its languages. `machines` maps (group, first, second) to the weights
    of an SVM whose positive class is `first`.
    """

    families: Mapping[str, Sequence[str]]
    machines: Mapping[tuple[str, str, str], np.ndarray]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted (lang, score) for each text."""
        return pa.concat_arrays(
            list(self._predict_blocks(pa.record_batch({"text": texts})))
        )

    def _predict_blocks(self, batch: pa.RecordBatch) -> Iterator[pa.StructArray]:
        for block in rebatch_by_text_size([batch], BLOCK_BYTES):
            languages = np.full(len(block), UNDETERMINED, object)
            scores = np.zeros(len(block))
            if self.families:
                vectors = VECTORIZER.of_block(block["text"])
                has_letter = np.asarray(
                    pc.match_substring_regex(block["text"], r"\pL").fill_null(False)
                )
                families, family_scores = self._vote(
                    vectors, ALL_FAMILIES, list(self.families)
                )
                for family in set(families[has_letter]):
                    in_family = has_letter & (families == family)
                    predictions, confidences = self._vote(
                        vectors, family, self.families[family]
                    )
                    languages[in_family], scores[in_family] = (
                        predictions[in_family],
                        (family_scores * confidences)[in_family],
                    )
            yield pa.StructArray.from_arrays(
                [pa.array(languages, pa.string()), scores], ["lang", "score"]
            )

    def _vote(
        self, vectors: SparseRows, group: str, classes: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most one-vs-one votes and its lowest pairwise confidence, which also breaks ties."""
        shape = (len(classes), len(vectors.bounds) - 1)
        votes = np.zeros(shape)
        min_margins = np.full(shape, np.inf)
        for first, second in combinations(range(len(classes)), 2):
            margins = vectors.dot(self.machines[group, classes[first], classes[second]])
            for class_idx, margin in ((first, margins), (second, -margins)):
                votes[class_idx] += margin > 0
                np.minimum(min_margins[class_idx], margin, out=min_margins[class_idx])
        confidences = 1 / (1 + np.exp(-STEEPNESS * min_margins))
        best_indices = np.argmax(votes + confidences, axis=0)
        return (
            np.array(classes, object)[best_indices],
            confidences[best_indices, np.arange(shape[1])],
        )
