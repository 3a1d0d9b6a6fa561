"""Two-stage language identification: predict the family, then the language within it.

Related languages share most of their character n-grams. An SVM trained on just two of them concentrates its
weights on the features that distinguish the pair, and only the predicted family's SVMs decide a text's language.
"""

import math
from collections.abc import Collection, Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.kernels.ngrams import N_FEATURES
from reelrank.llm.kernels.svm import (
    ALL_FAMILIES,
    UNDETERMINED,
    LanguageModel,
    fit_pairwise_svm,
)
from reelrank.llm.tables import broadcast_model, sample_per_label, scratch_tables
from reelrank.session import use_small_batches
from reelrank.sources.inputs import create_dataframe

# ISO 639-1 codes of widely written languages, by family.
LANGUAGE_FAMILIES = {
    "Germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Turkic": ("az", "kk", "tr", "uz"),
    "Uralic": ("et", "fi", "hu"),
    "Austronesian": ("id", "jv", "ms", "tl"),
    "Semitic": ("am", "ar", "he", "mt"),
}


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Collection[str]] = LANGUAGE_FAMILIES,
    examples_per_side: int = 1000,
    cost: float = 1.0,
    max_model_bytes: int = 512 << 20,
) -> LanguageModel:
    """Train a language classifier on `docs` (doc_id, text, lang). A language not in `families` forms its own family.

    One linear SVM is trained for each pair of families and each pair of languages within a family. Each
    is fitted in its own task, on the full texts of at most `examples_per_side` sampled documents per class,
    split evenly across a family's languages. Each SVM takes 1 MB and the model is broadcast to every
    executor, so a ValueError is raised if it would exceed `max_model_bytes`.

    Rows with no id, no language or no letters are ignored, and duplicate rows count once. With no
    training data, the model always predicts "und".
    """
    spark = docs.sparkSession
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    with scratch_tables(spark) as store:
        sample = store(
            sample_per_label(docs, labels, examples_per_side).filter(
                F.col("text").rlike(r"\p{L}")
            )
        )
        observed_families: dict[str, list[str]] = {}
        for (language,) in sorted(sample.select("label").distinct().collect()):
            observed_families.setdefault(
                family_by_language.get(language, f"only {language}"), []
            ).append(language)
        classes_by_group = {ALL_FAMILIES: list(observed_families)} | observed_families
        n_classifiers = sum(
            math.comb(len(classes), 2) for classes in classes_by_group.values()
        )
        if n_classifiers * N_FEATURES * 4 > max_model_bytes:
            raise ValueError(
                f"{n_classifiers} machines exceed max_model_bytes; group more languages into families"
            )
        class_pairs = [
            (group, *pair)
            for group, classes in classes_by_group.items()
            for pair in combinations(classes, 2)
        ]

        def generate_sample_quotas():
            for pair_id, (group, first, second) in enumerate(class_pairs):
                for class_name, sign in ((first, 1), (second, -1)):
                    languages = (
                        observed_families[class_name]
                        if group == ALL_FAMILIES
                        else [class_name]
                    )
                    quota = math.ceil(examples_per_side / len(languages))
                    yield from (
                        (pair_id, sign, language, quota) for language in languages
                    )

        def fit(rows: pa.Table) -> pa.Table:
            return fit_pairwise_svm(rows, cost)

        quotas = F.broadcast(
            create_dataframe(
                spark,
                generate_sample_quotas(),
                "duel INT, sign INT, label STRING, share INT",
            )
        )
        examples = sample.join(quotas, "label").filter(
            F.col("position") <= F.col("share")
        )
        fitted = (
            examples.groupBy("duel")
            .applyInArrow(fit, "duel INT, weights BINARY")
            .collect()
        )
    return LanguageModel(
        observed_families,
        {
            class_pairs[pair_id]: np.frombuffer(weights, np.float32)
            for pair_id, weights in fitted
        },
    )


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Predict (lang, score) from the full text, with a score in [0, 1]. Null text or text with no letters gives ("und", 0)."""
    use_small_batches(spark)
    model_broadcast = broadcast_model(spark, model)

    @F.arrow_udf("lang STRING, score DOUBLE")
    def predict(texts: pa.Array) -> pa.Array:
        return model_broadcast.value.predict(texts)

    return predict(text.cast("string"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, lang_pred, score) for every row, including duplicates and null ids. Predictions use only `text`."""
    predictions = docs.select(
        "doc_id",
        predict_language(docs.sparkSession, model, F.col("text")).alias("guess"),
    )
    return predictions.select(
        "doc_id", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Return the rows, unchanged, that are predicted to be in a `wanted` language with a score of at least `min_score`.

    By default, any language the model was trained on is accepted. A text on the decision boundary at both
    stages scores 0.25. Null texts and texts with no letters are always dropped.
    """

    def is_accepted(prediction: Column) -> Column:
        is_confident = (prediction["lang"] != UNDETERMINED) & (
            prediction["score"] >= min_score
        )
        return (
            is_confident
            if wanted is None
            else is_confident & prediction["lang"].isin(*wanted)
        )

    return docs.filter(
        F.exists(
            F.array(predict_language(docs.sparkSession, model, F.col("text"))),
            is_accepted,
        )
    )
