import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelrank.llm.kernels.previous_factors import (
    longest_previous_factors,
    sort_suffixes,
)
from reelrank.llm.queries import repeated_passage_report
from reelrank.llm.repeats import remove_repeats
from reelrank.llm.tables import read_table
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    apply_random_edits,
    generate_text,
    collect_values_by_id,
    words,
)


@given(st.text("ab", min_size=6, max_size=80).map(str.encode))
def test_longest_previous_factors(text):
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(text, np.uint8), np.arange(len(text) - 5), depth=6
    )
    expected = [
        max(
            length
            for length in range(7)
            if not length or text.find(text[i : i + length]) < i
        )
        for i in suffix_array
    ]
    assert longest_previous_factors(suffix_array, lcp).tolist() == expected


@pytest.mark.parametrize(
    "window, keep_first, crowd",
    [(40, True, 3), (40, False, 3), (400, True, 256), (400, False, 4)],
)
def test_matches_brute_force_for_any_hot_key_threshold(
    spark, as_if_huge, window, keep_first, crowd
):
    rng = random.Random(6)
    texts = [apply_random_edits(words(i % 5, 300), i, i % 4) for i in range(30)]
    texts += [
        generate_text(100 + i, i)
        + generate_text(7, 90)[: window - 30 + 2 * i]
        + generate_text(200 + i, 70)
        for i in range(40)
    ]
    texts += ["".join(rng.choices(["ab" * 9, "a", "b"], k=200)) for _ in range(5)]
    texts += [
        "a" * 3000,
        "a" * window,
        "xyz" * 500 + generate_text(8, 80) * 3,
        generate_text(9, 30_000) + generate_text(1, 100),
    ]
    texts = dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    result_df = remove_repeats(
        documents(spark, texts.items()), window, keep_first, crowd
    )
    assert collect_values_by_id(result_df) == brute_force.without_repeats(
        texts, window, keep_first
    )


def test_keeps_first_occurrence_and_handles_edge_case_rows(spark):
    rows = [
        (2, "=abcdefgé"),
        (1, "abcdefgè"),
        (3, "abcdefg"),
        (4, None),
        (5, ""),
        (6, "z" * 1_000_000),
    ]
    result_df = remove_repeats(
        documents(spark, [*rows, rows[1], (None, "abcdefgè")]), window=8
    )
    assert collect_values_by_id(result_df) == {
        1: (9, [], "abcdefgè".encode()),
        2: (10, [(1, 9)], b"=\xa9"),
        3: (7, [], b"abcdefg"),
        4: (0, [], b""),
        5: (0, [], b""),
        6: (1_000_000, [(1, 1_000_000)], b"z"),
    }


def test_report_matches_brute_force_on_smallest_sample_corpus(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert collect_values_by_id(repeated_passage_report(spark, data_dir)) == {
        doc_id: (
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, spans, retained_bytes) in brute_force.without_repeats(
            texts, 400, keep_first=False
        ).items()
    }


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
