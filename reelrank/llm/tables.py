"""Helpers for reading and deduplicating corpus tables and materializing intermediate results."""

import math
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.joins import attach, fits_broadcast
from reelrank.operators.ranking import get_top_n_per_group
from reelrank.session import overridden
from reelrank.sources.inputs import table_path
from reelrank.sources.workspace import materialize, resolve_output_folder

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Parquet options for tables with multi-megabyte rows, to limit how many rows writers and readers buffer.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

Store = Callable[..., DataFrame]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def deduplicate_by_id(df: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `order_col` for each id.

    Uniqueness is checked first, so a table with unique ids is not shuffled.
    """
    valid_df = df.filter(F.col(id_col).isNotNull())
    if valid_df.groupBy(id_col).count().filter(F.col("count") > 1).isEmpty():
        return valid_df
    row = F.struct("*")
    return (
        valid_df.groupBy(id_col)
        .agg(F.max_by(row, F.struct(order_col, F.to_json(row))).alias("row"))
        .select("row.*")
    )


def get_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return (doc_id, text), with ids made unique by `deduplicate_by_id`. Null texts become empty strings."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text.alias("text")), "doc_id", "text"
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter `docs` to rows whose doc_id is ("left_semi") or is not ("left_anti") in the materialized table `ids`."""
    ids = ids.select(F.col("doc_id").alias("wanted"))
    return docs.join(
        F.broadcast(ids) if fits_broadcast(ids) else ids,
        docs["doc_id"] == ids["wanted"],
        how,
    )


def sample_per_label(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample up to `max_per_label` documents per label in `labels` (doc_id, label) as (label, position, text).

    Sampling uses a hash of the id, so it is deterministic, and only the sampled texts are shuffled.
    Each label is first downsampled to a safe margin above its quota, so no task receives all rows of a large label.
    """
    labels = labels.dropna().distinct()
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    with_counts = attach(labels, materialize(labels.groupBy("label").count()), "label")
    candidates = with_counts.filter(
        sample_key * F.col("count") <= (math.sqrt(max_per_label) + 4) ** 2
    ).drop("count")
    sampled = materialize(
        get_top_n_per_group(
            candidates, ["label"], [sample_key, "doc_id"], max_per_label
        )
    )
    texts = attach(docs.select("doc_id", "text"), sampled, "doc_id")
    return texts.groupBy("label", "position").agg(F.max("text").alias("text")).dropna()


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size along with its code, so executors do not need the code installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to shared storage and reads it back with its lineage truncated.

    Tables are written to a scratch directory that is deleted when the context exits. A table's shuffle
    files are cleaned up as soon as it is written, since nothing is recomputed from them.
    """
    scratch_dir = resolve_output_folder(spark, None, "scratch")
    table_ids = count()

    def store(df: DataFrame, **options: str) -> DataFrame:
        table_dir = scratch_dir / str(next(table_ids))
        with overridden(spark, SHUFFLE_CLEANUP_CONF):
            df.write.options(**options).parquet(table_dir.path)
        return table_dir.read(df.schema)

    try:
        yield store
    finally:
        scratch_dir.file_system.delete(scratch_dir.hadoop_path, True)
