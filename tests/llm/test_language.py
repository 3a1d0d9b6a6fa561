import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.llm.kernels.svm import VECTORIZER
from reelrank.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from reelrank.llm.queries import language_report
from reelrank.llm.tables import read_table
from tests.llm.support import collect_by_id, documents, generate_text, create_test_df

LABELLED_DOCS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"

# Synthetic languages. Languages in the same family share most of their syllables.
SYLLABLES = {
    "da": "sk or en et ig sæ øj".split(),
    "no": "sk or en et ig kj øy".split(),
    "es": "la ra mo ti ca ñu ll".split(),
    "pt": "la ra mo ti ca ão lh".split(),
    "zh": list("天地人山水火木"),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 40, SYLLABLES[lang]), lang)
        for i, lang in enumerate(list(SYLLABLES) * 30)
    ]
    rows += [
        rows[0],
        (900, None, "fr"),
        (901, "12 34", "it"),
        (902, "text", None),
        (None, "text", "de"),
    ]
    return fit_language_model(
        create_test_df(spark, rows, LABELLED_DOCS_SCHEMA), examples_per_side=20
    )


def test_trains_pairwise_classifiers_only_for_families_and_sibling_languages(model):
    assert model.families == {
        "Germanic": ["da", "no"],
        "Romance": ["es", "pt"],
        "only zh": ["zh"],
    }
    assert sorted(group for group, _, _ in model.machines) == [
        "",
        "",
        "",
        "Germanic",
        "Romance",
    ]


def test_distinguishes_related_languages_on_unseen_texts(spark, model):
    labels = list(SYLLABLES) * 20
    docs_df = documents(
        spark,
        [
            (i, generate_text(1000 + i, 25, SYLLABLES[lang]).upper())
            for i, lang in enumerate(labels)
        ],
    )
    predictions = collect_by_id(identify_languages(docs_df, model))
    assert [predictions[i].lang_pred for i in range(len(labels))] == labels
    assert all(0.65 < row.score <= 1 for row in predictions.values())


def test_classifies_very_long_text_without_truncation(spark, model):
    text = generate_text(1, 5000, SYLLABLES["da"]) + generate_text(
        2, 200_000, SYLLABLES["pt"]
    )
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "pt"
    )


def test_features_are_independent_of_slice_size_and_batching(monkeypatch):
    def vectorize(texts):
        return [
            dict(zip(*example))
            for example in VECTORIZER.of_block(pa.array(texts, pa.string()))
        ]

    texts = [generate_text(1, 30), None, "", "a", generate_text(2, 9) + " 1, 2!"]
    unbatched_vectors = [vectorize([text])[0] for text in texts]
    monkeypatch.setattr("reelrank.llm.kernels.ngrams.SLICE_BYTES", 7)
    assert vectorize(texts) == unbatched_vectors
    assert sum(value**2 for value in unbatched_vectors[0].values()) == pytest.approx(
        1, abs=1e-5
    )


def test_filter_drops_rejected_rows_and_leaves_others_unchanged(spark, model):
    spanish = generate_text(1, 30, SYLLABLES["es"])
    danish = generate_text(2, 30, SYLLABLES["da"])
    rows = [
        (1, spanish),
        (1, spanish),
        (None, danish),
        (2, None),
        (3, ""),
        (4, "12 €!"),
        (5, "ωψ"),
    ]
    docs_df = documents(spark, rows)
    undetermined_df = identify_languages(docs_df, model).filter("lang_pred = 'und'")
    assert sorted(undetermined_df.collect()) == [
        (2, "und", 0),
        (3, "und", 0),
        (4, "und", 0),
    ]
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.schema == docs_df.schema
    assert sorted(row.text for row in filtered_df.collect()) == sorted(
        [spanish, spanish, danish]
    )
    assert [
        row.text for row in filter_by_language(docs_df, model, wanted=["da"]).collect()
    ] == [danish]


def test_empty_tables_and_single_language(spark, model):
    docs_df = documents(spark, [(1, "text")])
    assert identify_languages(documents(spark, []), model).collect() == []
    assert identify_languages(
        docs_df, fit_language_model(create_test_df(spark, [], LABELLED_DOCS_SCHEMA))
    ).collect() == [(1, "und", 0)]
    assert identify_languages(
        docs_df,
        fit_language_model(
            create_test_df(spark, [(1, "a", "en")], LABELLED_DOCS_SCHEMA)
        ),
    ).collect() == [(1, "en", 1)]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs_df = read_table(spark, sample_dir, "documents")
    masked_label = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, "hidden"
    ).otherwise(F.col("lang"))
    docs_df.withColumn("lang", masked_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = (
        language_report(spark, str(tmp_path))
        .filter("held_out")
        .join(docs_df, "doc_id")
        .collect()
    )
    assert all(row.lang_pred != "hidden" for row in rows)
    assert sum(row.lang_pred == row.lang for row in rows) > 0.98 * len(rows) > 0
