"""Approximate nearest neighbour search by cosine similarity, using collision-counting LSH."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numbers import total
from reelrank.llm.kernels.collisions import BruteForceIndex, LshConfig, search_shard
from reelrank.llm.tables import deduplicate_by_id
from reelrank.operators.ranking import get_top_n_per_group
from reelrank.session import get_shuffle_partitions

SHARD_ROWS = BLOCK_ROWS = 8192

# Cosine similarities within this tolerance are treated as tied when measuring recall.
ROUNDING_TOLERANCE = 1e-12


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    lsh_config: LshConfig = LshConfig(),
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the approximate k nearest neighbours of each query.

    Both inputs have columns (vec_id, embedding). All vectors are indexed in shards of about `shard_rows`, and
    each block of about `block_rows` queries searches every shard. Both are hash-partitioned by id, so identical
    vectors do not cause skew. The score is the exact cosine similarity in double precision. Ties go to the
    smaller id, and a query never matches its own id.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are excluded. Only vectors
    of the same dimension are compared. Rows with a null id are dropped, duplicate ids are deduplicated (keeping
    the greatest vector), and other columns are ignored.
    """

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return search_shard(block, shard, k, lsh_config)

    return _search_top_k(queries, vectors, search, k, shard_rows, block_rows)


def measure_recall(
    results: DataFrame, queries: DataFrame, vectors: DataFrame, k: int = 5
) -> DataFrame:
    """Compute recall@k of `results` against the exact neighbours of `queries`, as one (n_true, n_found, recall) row.

    Use this to tune `LshConfig`. The ground truth requires a brute-force search, so `queries` may be a subset
    of those originally searched. A vector tied with the k-th neighbour counts as a hit. Invalid and duplicate
    rows are handled as in `nearest_neighbours`. Recall is null if there are no true neighbours.
    """

    def search_brute_force(block: pa.Table, shard: pa.Table) -> pa.Table:
        return search_shard(block, shard, k, LshConfig(projections=1), BruteForceIndex)

    ground_truth = _search_top_k(
        queries, vectors, search_brute_force, k, SHARD_ROWS, BLOCK_ROWS
    )
    thresholds = ground_truth.groupBy("query_id").agg(
        F.count("*").alias("n_true"), F.min("score").alias("bar")
    )
    is_hit = (F.col("rank") <= k) & (
        F.col("score") >= F.col("bar") - ROUNDING_TOLERANCE
    )
    hit_counts = (
        thresholds.join(results, "query_id", "left")
        .groupBy("query_id", "n_true")
        .agg(F.count_if(is_hit).alias("n"))
    )
    totals = hit_counts.agg(
        total("n_true").alias("n_true"), total("n").alias("n_found")
    )
    return totals.withColumn("recall", F.try_divide("n_found", "n_true"))


def _search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    search: Callable,
    k: int,
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    """Run `search` on every (query block, shard) pair and return the top k results for each query."""
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    n_shards = max(1, math.ceil(vectors.count() / shard_rows))
    query_side = queries.select(
        "*",
        _hash_partition_id(n_blocks).alias("block"),
        _explode_partition_ids(n_shards).alias("shard"),
    )
    index_side = vectors.select(
        "*",
        _explode_partition_ids(n_blocks).alias("block"),
        _hash_partition_id(n_shards).alias("shard"),
    )
    # Cells are compute-heavy for their size, so adaptive query execution must not coalesce the partitions.
    cell_keys = ["dimensions", "block", "shard"]
    n_partitions = 4 * get_shuffle_partitions(vectors.sparkSession)
    cells = (
        query_side.repartition(n_partitions, *cell_keys)
        .groupBy(cell_keys)
        .cogroup(index_side.repartition(n_partitions, *cell_keys).groupBy(cell_keys))
    )
    candidates = cells.applyInArrow(
        search, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )
    top_k = get_top_n_per_group(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return top_k.select(
        "query_id", F.col("position").cast("int").alias("rank"), "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_vectors = vectors.filter(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )
    deduplicated = deduplicate_by_id(
        valid_vectors.select(F.col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )
    return deduplicated.withColumn("dimensions", F.size("embedding"))


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))
