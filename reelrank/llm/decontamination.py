"""Detect benchmark contamination in training documents.

The corpus is split into shards, each with a word-level FM-index. The index is a table, so it can be
persisted once and reused for later benchmarks. No text is shuffled, and matches are exact.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.kernels.blocks import ROW_BYTES
from reelrank.llm.kernels.fm_index import (
    SHARDS_SCHEMA,
    Phrases,
    cut_words,
    index_shards,
    search_shards,
)
from reelrank.llm.spans import SPANS_SCHEMA, total_span_length, merge_spans
from reelrank.llm.tables import (
    LARGE_ROW_PARQUET_OPTIONS,
    broadcast_model,
    filter_by_ids,
    deduplicate_by_id,
    scratch_tables,
    get_texts_by_id,
)
from reelrank.operators.joins import attach
from reelrank.session import use_small_batches
from reelrank.sources.workspace import materialize, materialize_large


def build_index(docs: DataFrame, shard_bytes: int = 2 << 20) -> DataFrame:
    """Build an FM-index with one row per shard of about `shard_bytes` of text. Longer documents are not split.

    A word is a run of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. Null text has no
    words. Rows with a null id are dropped, rows are deduplicated by id (keeping the maximum text), and
    other columns are ignored.
    """
    use_small_batches(docs.sparkSession)
    return get_texts_by_id(docs).mapInArrow(
        lambda batches: index_shards(batches, shard_bytes), SHARDS_SCHEMA
    )


def search_index(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_ratio: float = 0.05,
    partition_bytes: int = 8 << 20,
) -> DataFrame:
    """Search a stored index and return (doc_id, n_words, n_hit, item_ids, spans, contaminated) per document.

    A phrase is an n-gram of `window` words from an item in `benchmark` (item_id, text), or the whole item
    if it is shorter. `spans` holds the maximal runs of words covered by phrase matches, and `item_ids` lists
    the matching items, sorted as strings. A document is contaminated if at least one word, and at least
    `min_hit_ratio` of its words, is matched.

    The benchmark is split by total size into partitions of about `partition_bytes`. Each is broadcast and
    requires its own scan of the index. An item without words matches nothing, a null item id is reported
    as "", and rows with the same id are treated as one item.
    """
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = materialize(
        benchmark.select(item_id, F.col("text").cast("string")).dropna().distinct()
    )
    total_bytes = items.agg(
        F.sum(F.octet_length("item_id") + F.octet_length("text") + ROW_BYTES)
    ).first()[0]
    n_partitions = math.ceil((total_bytes or 1) / partition_bytes)

    def find_partition_hits(partition_id: int) -> DataFrame:
        partition_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_partitions)) == partition_id
        ).toArrow()
        phrases = broadcast_model(
            index.sparkSession, Phrases.of_items(partition_items, window)
        )
        schema = f"doc_id BIGINT, item_ids ARRAY<STRING>, spans {SPANS_SCHEMA}"
        return index.mapInArrow(
            lambda shards: search_shards(shards, phrases.value), schema
        )

    agg_exprs = (
        F.flatten(F.collect_list(name)).alias(name) for name in ("item_ids", "spans")
    )
    hits = (
        reduce(DataFrame.union, map(find_partition_hits, range(n_partitions)))
        .groupBy("doc_id")
        .agg(*agg_exprs)
    )
    word_counts = index.select(F.inline(F.arrays_zip("doc_ids", "doc_words"))).toDF(
        "doc_id", "n_words"
    )
    report = word_counts.join(hits, "doc_id", "left").withColumns(
        {
            "item_ids": F.coalesce(
                F.sort_array(F.array_distinct("item_ids")), F.array()
            ),
            "spans": F.coalesce(merge_spans(F.col("spans")), F.array()),
        }
    )
    n_hit = total_span_length(F.col("spans"))
    is_contaminated = (
        (n_hit > 0) & (F.try_divide(n_hit, "n_words") >= min_hit_ratio)
    ).alias("contaminated")
    return report.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", "spans", is_contaminated
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_hit_ratio: float = 0.05
) -> DataFrame:
    """Build a temporary index of `docs` and run `search_index` on it. Either input may be empty."""
    with scratch_tables(docs.sparkSession) as store:
        return materialize_large(
            search_index(
                store(build_index(docs), **LARGE_ROW_PARQUET_OPTIONS),
                benchmark,
                window,
                min_hit_ratio,
            )
        )


def drop_contaminated(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Deduplicate documents by id and drop those flagged as contaminated in `report`, keeping all columns."""
    return filter_by_ids(
        deduplicate_by_id(docs, "doc_id", "text"),
        report.filter("contaminated"),
        "left_anti",
    )


def remove_contaminated_spans(docs: DataFrame, report: DataFrame) -> DataFrame:
    """Return (doc_id, text) with the reported spans removed, preserving the rest of each document."""
    with_spans = attach(
        get_texts_by_id(docs),
        report.filter(F.col("n_hit") > 0).select("doc_id", "spans"),
        "doc_id",
        "left",
    )
    return with_spans.select(
        "doc_id", F.arrow_udf(cut_words, "string")("text", "spans").alias("text")
    )
