import random
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm.kernels.divide_skip import divide_skip
from reelrank.llm.kernels.link_counts import count_links_in_cell
from reelrank.llm.near_duplicates import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from reelrank.llm.queries import near_duplicate_report
from reelrank.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.support import (
    collect_by_id,
    documents,
    apply_random_edits,
    generate_text,
    collect_values_by_id,
    words,
)

DOC_ID_STRATEGY = st.integers(0, 15)
DOC_ID_SETS_STRATEGY = st.lists(st.sets(DOC_ID_STRATEGY), max_size=12)


@given(
    DOC_ID_SETS_STRATEGY,
    st.dictionaries(DOC_ID_STRATEGY, st.integers(1, 6), min_size=1),
    st.booleans(),
)
def test_divide_skip_returns_exactly_the_documents_meeting_min_counts(
    posting_lists, min_counts, scale_up
):
    scale = 200 if scale_up else 1
    expected = [
        doc_id
        for doc_id in sorted(min_counts)
        if sum(doc_id in postings for postings in posting_lists) >= min_counts[doc_id]
    ]
    scaled_min_counts = {doc_id: count * scale for doc_id, count in min_counts.items()}
    assert (
        list(
            divide_skip(
                [sorted(postings) for postings in posting_lists] * scale,
                scaled_min_counts,
            )
        )
        == expected
    )


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(1, 24)), min_size=1, max_size=12),
    st.sampled_from([1, 16]),
    st.integers(1, 100),
)
def test_cell_link_counts_match_brute_force_with_few_or_many_common_shingles(
    diffs, n_common, threshold_pct
):
    shingle_sets = [set(range(n_common)) ^ diff for diff in diffs]
    roles = {"asks": True, "listed": True, "earlier_leaders": []}
    rows = [
        {"shingles": sorted(shingles), "copies": i + 1, **roles}
        for i, shingles in enumerate(shingle_sets)
    ]
    expected = [0] * len(shingle_sets)
    for a, b in brute_force.find_similar_pairs(
        dict(enumerate(shingle_sets)), threshold_pct
    ):
        expected[a] += rows[b]["copies"]
        expected[b] += rows[a]["copies"]
    assert (
        count_links_in_cell(
            pa.RecordBatch.from_pylist(rows), Fraction(threshold_pct, 100)
        ).tolist()
        == expected
    )


def families() -> dict:
    """Generate groups of similar texts, keyed by random document ID.

    Includes copies above and below the similarity threshold, one large cluster, templated texts and a transitive chain.
    """
    texts = [
        apply_random_edits(words(i % 20, 30 + 5 * (i % 20)), i, i % 7)
        for i in range(160)
    ]
    texts += [apply_random_edits(words(99, 100), i, i % 4) for i in range(150)]
    texts += [
        f"{generate_text(98, 60)} {generate_text(1000 + i, i)}" for i in range(40)
    ]
    texts += [" ".join(words(97, 400)[7 * i : 7 * i + 60]) for i in range(40)]
    return dict(zip(random.Random(0).sample(range(-(2**61), 2**61), len(texts)), texts))


@pytest.mark.parametrize(
    "width, percent, cell_size", [(5, 75, 256), (5, 75, 6), (2, 90, 20)]
)
def test_groups_match_brute_force_for_any_cell_size(
    spark, as_if_huge, width, percent, cell_size
):
    texts = families()
    result_df = near_duplicate_groups(
        documents(spark, texts.items()), width, percent / 100, cell_size
    )
    assert collect_values_by_id(result_df) == brute_force.find_near_duplicate_groups(
        texts, width, percent
    )


@pytest.mark.parametrize("cell_size", [1024, 25])
def test_jaccard_join_matches_brute_force_for_any_cell_size(spark, cell_size):
    texts = families() | {
        1: None,
        2: "",
        3: "",
        4: "Hi you",
        5: "hi  you",
        6: "a b c d e f g",
        7: "a b c d e f g h",
    }
    docs_df = documents(spark, [*texts.items(), (4, texts[4]), (None, "hi you")])
    assert collect_values_by_id(
        jaccard_join(docs_df, cell_size=cell_size)
    ) == brute_force.jaccard_join(texts)


def test_inclusive_threshold_and_edge_case_rows(spark):
    long_doc_words = words(1, 150_000)
    rows = [
        (1, "a b c d e f g"),
        (2, "A\tB  c d e f g h"),
        (3, "a b c d e f x y"),
        (4, "Hi you"),
        (5, " hi\nyou "),
    ]
    rows += [
        (6, "É"),
        (7, "é"),
        (8, None),
        (9, ""),
        (10, " \n"),
        (11, " ".join(long_doc_words)),
        (12, apply_random_edits(long_doc_words, 2, 50)),
    ]
    docs_df = documents(spark, [*rows, rows[0], (None, "hi you")])
    groups = collect_by_id(near_duplicate_groups(docs_df))
    assert [groups[i].component_id for i in sorted(groups)] == [
        1,
        1,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
        11,
    ]
    assert [groups[i].n_shingles for i in range(1, 11)] == [
        3,
        4,
        4,
        1,
        1,
        1,
        1,
        0,
        0,
        0,
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(collect_by_id(deduplicated_df)) == [1, 3, 4, 6, 7, 8, 9, 10, 11]


def test_report_matches_brute_force_on_sample_corpus(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    assert collect_values_by_id(
        near_duplicate_report(spark, sample_dir)
    ) == brute_force.find_near_duplicate_groups(texts)


@pytest.mark.parametrize("operator", [near_duplicate_groups, jaccard_join])
def test_empty_table(spark, operator):
    assert operator(documents(spark, [])).collect() == []
