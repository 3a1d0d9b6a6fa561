import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelrank.llm.kernels.re_pair import compress
from reelrank.llm.kernels.tokens import Encoder, BytesCache
from reelrank.llm.queries import token_file_report
from reelrank.llm.tables import read_table
from reelrank.llm.token_files import (
    DEFAULT_TOKENIZER,
    read_token_files,
    write_token_files,
)
from reelrank.session import overridden, get_shuffle_partitions
from tests.llm.support import documents, generate_text


def definition(tokenizer_name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], tokenizer_name).read_text("utf-8")


def expected_token_ids(texts, tokenizer_name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_str(definition(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]


@given(
    st.lists(st.integers(0, 3), max_size=60),
    st.integers(1, 30),
    st.sampled_from([4, 100_000]),
    st.data(),
)
def test_grammar_extracts_original_ids_for_any_range(
    pattern, n_repeats, n_terminals, data
):
    ids = np.array(pattern * n_repeats, np.int64) * (n_terminals // 4)
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert (
        compress(ids, n_terminals).extract(start, end).tolist()
        == ids[start:end].tolist()
    )


@pytest.mark.parametrize("motif", [[0], range(200)])
def test_repetitive_input_compresses_into_nested_rules(motif):
    grammar = compress(np.resize(motif, 100_000), 200)
    assert len(grammar.sequence) + grammar.rules.size < 500
    assert grammar.lengths.max() > 5000


def test_rule_count_is_capped_by_symbol_space():
    ids = np.tile(np.random.default_rng(0).integers(0, 61_000, 20_000), 8)
    grammar = compress(ids, 61_000)
    assert 4400 < len(grammar.rules) <= 2**16 - 61_000
    assert np.array_equal(grammar.extract(0, len(ids)), ids)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_reference_tokenizer(name):
    fragments = [
        *" \n\t\r.,'\0\x1c\x85\xa0   　é語😀a1",
        "  ",
        "'s",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)
    ] + [None]
    ids, counts = Encoder(definition(name), 0).encode(pa.array(texts))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected_token_ids(texts, name)


def test_cache_collisions_and_eviction_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("reelrank.llm.kernels.tokens.MEMO_BYTES", 4096)
    monkeypatch.setattr("reelrank.llm.kernels.tokens.MEMO_SLOT_BITS", 6)
    encoder = Encoder(definition(), 0)
    texts = [generate_text(i // 2, 30) for i in range(40)] + [
        "",
        generate_text(1, 999),
        "a",
        "a",
    ]
    assert [
        encoder.encode(pa.array([text]))[0].tolist() for text in texts
    ] == expected_token_ids(texts)


def test_full_cache_retains_recently_used_entries(monkeypatch):
    monkeypatch.setattr("reelrank.llm.kernels.tokens.MEMO_BYTES", 4096)
    monkeypatch.setattr("reelrank.llm.kernels.tokens.ENTRIES_PER_MOVE", 2)

    def make_binary_array(prefix):
        return pa.array(
            [f"{prefix}-{i}" * (i + 1) for i in range(9)], pa.large_binary()
        )

    cache, hot_indices = BytesCache(), [0, 1, 3, 4, 8]
    cache.add(make_binary_array("word"), make_binary_array("id"))
    for cold_prefix in range(100):
        assert cache.get(
            make_binary_array("word").take(hot_indices)
        ) == make_binary_array("id").take(hot_indices)
        cache.add(make_binary_array(cold_prefix), make_binary_array(-cold_prefix))


def test_partition_count_scales_with_input_size(spark, tmp_path, output, monkeypatch):
    monkeypatch.setattr("reelrank.sources.sizing.INPUT_BYTES_PER_PARTITION", 4096)
    documents(spark, [(i, generate_text(i, 40)) for i in range(200)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with overridden(
        spark,
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"},
    ):
        write_token_files(read_table(spark, str(tmp_path), "documents"), output.path)
        assert get_shuffle_partitions(spark) == 1
    assert len(output.read_json("manifest.json")["part_starts"]) > 3


def test_files_store_all_rows_in_order_and_support_range_reads(
    spark, as_if_huge, tmp_path
):
    rows = [
        (None, "no id"),
        (-5, None),
        (-4, ""),
        (-3, "a"),
        (-3, "a"),
        (-3, "b"),
        (-2, generate_text(0, 60_000)),
    ]
    rows += [(i, generate_text(i % 9, 40)) for i in range(200)]
    path = str(tmp_path / "tokens")
    expected = expected_token_ids(text for _, text in rows)
    write_token_files(documents(spark, rows[::-1]), path, shard_bytes=9000)

    def read_tokens(**bounds):
        token_rows = read_token_files(spark, path, **bounds).orderBy("start").collect()
        return [
            (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in token_rows
        ]

    assert read_tokens() == [(doc_id, ids) for (doc_id, _), ids in zip(rows, expected)]
    stream = sum(expected, [])
    for start, end in [
        (0, 1),
        (700, 777),
        (len(stream) - 20_000, len(stream) + 5),
        (9, 9),
    ]:
        assert [
            token for _, ids in read_tokens(start=start, end=end) for token in ids
        ] == stream[start:end]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), path)


def test_null_id_rows_are_balanced_across_partitions_and_sorted(
    spark, as_if_huge, output
):
    texts = [f"{generate_text(i % 50, 20)} {generate_text(i, 5)}" for i in range(400)]
    write_token_files(documents(spark, [(None, text) for text in texts]), output.path)
    partition_offsets = output.read_json("manifest.json")["part_starts"]
    assert np.diff(partition_offsets).max() < 1.25 * partition_offsets[
        -1
    ] / get_shuffle_partitions(spark)
    token_rows = read_token_files(spark, output.path).orderBy("start").collect()
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in token_rows
    ] == expected_token_ids(sorted(texts))


def test_report_matches_reference_tokenizer_on_sample_corpus(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    token_ids_per_doc = expected_token_ids(row.text for row in docs)
    docs_with_offsets = zip(
        docs, accumulate(map(len, token_ids_per_doc), initial=0), token_ids_per_doc
    )
    expected = [
        (row.doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for row, start, token_ids in docs_with_offsets
    ]
    assert sorted(token_file_report(spark, sample_dir).collect()) == expected


def test_empty_table(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "tokens"))
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
