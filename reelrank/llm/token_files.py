"""Store a corpus as a single stream of token ids in grammar-compressed files that support random access.

A token directory contains:

- `shards/`: Parquet, one row per shard. `sequence` holds its ids after Re-Pair compression, `rules` the two symbols
  of each nonterminal and `lengths` the number of ids each expands to. Symbols are little-endian and use two
  bytes if the vocabulary allows, otherwise four; lengths use four. `doc_ids` and `doc_tokens` list the shard's
  documents. The shard starts at `offset` within its `part`, the partition written by one task.
- `manifest.json`: `n_ids` (the first nonterminal id), `end_id`, and `part_starts` (the stream offset of each
  partition, followed by the end offset of the last one).
"""

import os
from bisect import bisect_left, bisect_right
from itertools import accumulate
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.kernels.tokens import (
    DOCUMENTS_SCHEMA,
    SHARDS_SCHEMA,
    Encoder,
    decode_shards,
    encode_shards,
)
from reelrank.llm.tables import LARGE_ROW_PARQUET_OPTIONS, broadcast_model
from reelrank.session import use_small_batches
from reelrank.sources.folders import Folder
from reelrank.sources.sizing import limit_task_size

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    shard_bytes: int = 2 << 20,
) -> None:
    """Tokenize each full text, append `end_id`, and write to the new directory `path` in ascending doc_id order.

    `tokenizer_file` is a local JSON file for the tokenizers library and defaults to DEFAULT_TOKENIZER in
    $TOKENIZER_DIR. Each shard holds about `shard_bytes` of text, and documents are never split across shards.
    The write is atomic, and an existing directory is not overwritten.

    Duplicate rows are preserved, since a mixture may oversample documents on purpose. Null ids sort
    first, and rows with the same id are ordered by text. A null or empty text encodes to just `end_id`,
    an empty table produces an empty stream, and other columns are ignored.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    encoder = Encoder(tokenizer_json, end_id)
    encoder_bc = broadcast_model(spark, encoder)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
    )
    # Partitioning on a text prefix preserves the sort order and spreads duplicate or null ids across tasks.
    sorted_df = texts.repartitionByRange(
        "doc_id", F.substring("text", 1, 64)
    ).sortWithinPartitions("doc_id", "text")
    partitioned = sorted_df.withColumn("part", F.spark_partition_id())
    shards = partitioned.mapInArrow(
        lambda batches: encode_shards(batches, encoder_bc.value, shard_bytes),
        SHARDS_SCHEMA,
    )
    with limit_task_size(docs), Folder(spark, path).staged() as staging_dir:
        shards.write.options(**LARGE_ROW_PARQUET_OPTIONS).parquet(
            (staging_dir / "shards").path, compression="none"
        )
        part_sizes = dict(
            (staging_dir / "shards")
            .read(SHARDS_SCHEMA)
            .groupBy("part")
            .sum("n_tokens")
            .collect()
        )
        starts = accumulate(
            (part_sizes.get(part, 0) for part in range(max(part_sizes, default=0) + 1)),
            initial=0,
        )
        staging_dir.write_json(
            "manifest.json",
            {"n_ids": encoder.n_ids, "end_id": end_id, "part_starts": list(starts)},
        )


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, end: int | None = None
) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids) for each document, with `ids` packed as little-endian uint32.

    If `start` or `end` is given, only that range of the stream is decoded, and documents are clipped to it.
    """
    folder = Folder(spark, path)
    manifest = folder.read_json("manifest.json")
    part_starts = manifest["part_starts"]
    end = part_starts[-1] if end is None else end
    overlaps_range = F.col("part").between(
        bisect_right(part_starts, start) - 1, bisect_left(part_starts, end) - 1
    )
    shards = (folder / "shards").read(SHARDS_SCHEMA).filter(overlaps_range)
    return shards.mapInArrow(
        lambda batches: decode_shards(batches, manifest, start, end), DOCUMENTS_SCHEMA
    )
