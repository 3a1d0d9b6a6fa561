"""Item-based collaborative filtering on co-ratings. Ratings must contain only valid rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank import defaults
from reelrank.functions.numbers import SCORE_DECIMALS, score_sort_key, total
from reelrank.kernels.arrays import PARTIAL_SUMS_SCHEMA
from reelrank.kernels.co_rating import (
    NEIGHBOURS_SCHEMA,
    STRIPS_SCHEMA,
    Tiling,
    top_neighbours_in_block,
    build_strips,
    compute_tile_sums,
)
from reelrank.operators.joins import attach
from reelrank.operators.matrix import USER_ITEM_KEY, to_cells
from reelrank.operators.partial_sums import reduce_by_key
from reelrank.operators.ranking import add_row_numbers, get_top_n_per_group
from reelrank.sources.workspace import materialize, materialize_large

# A tile of this shape (items, neighbours) uses 128 MB and aggregates about CELLS_PER_SHARD cells.
TILE_SHAPE = (1024, 4096)
CELLS_PER_SHARD = 32_000_000


def co_rated_neighbours(
    ratings: DataFrame,
    length: int = defaults.LIST_LENGTH,
    min_ratings: int = defaults.RECOMMEND_MIN_RATINGS,
    min_common_users: int = 10,
    only_for: DataFrame | None = None,
    tile_shape: tuple[int, int] = TILE_SHAPE,
    cells_per_shard: int = CELLS_PER_SHARD,
) -> DataFrame:
    """Return each item's nearest neighbours among popular items, by adjusted cosine similarity over common users.

    Per-user item pairs are never materialized as rows. Each task streams a shard of users through one
    fixed-size tile of the item-by-neighbour sums, so the work for a very active user is spread over all tiles.
    `only_for` restricts the output to the given item ids; by default all items are included.
    """
    cells = materialize_large(to_cells(ratings).drop("scatter"))
    items = _index_items(cells, min_ratings, min_common_users, only_for)
    tiling, n_shards = _plan_tiles(items, tile_shape, cells_per_shard)
    partial_sums = _build_tiles(cells, items, tiling, n_shards).mapInArrow(
        lambda batches: compute_tile_sums(batches, tiling), PARTIAL_SUMS_SCHEMA
    )
    top_per_block = reduce_by_key(
        partial_sums,
        lambda keys, totals: top_neighbours_in_block(
            keys, totals, tiling, length, min_common_users, SCORE_DECIMALS
        ),
        NEIGHBOURS_SCHEMA,
    )
    top_neighbours = get_top_n_per_group(
        top_per_block,
        ["index"],
        [score_sort_key(F.col("similarity")).desc(), "neighbour_index"],
        length,
    )
    id_lookup = items.select("index", "item_id")
    neighbours = attach(
        top_neighbours.join(id_lookup, "index"),
        id_lookup.toDF("neighbour_index", "neighbour_id"),
        "neighbour_index",
    )
    return neighbours.select(
        "item_id", "position", "neighbour_id", "similarity", "n_common"
    )


def _index_items(
    cells: DataFrame,
    min_ratings: int,
    min_common_users: int,
    only_for: DataFrame | None,
) -> DataFrame:
    """Assign a zero-based `index` to items with enough raters, ordering candidate neighbours first, then by id."""
    items = (
        cells.groupBy("item_id")
        .agg(
            F.count("*").alias("n_users"),
            (F.sum("n") > min_ratings).alias("is_neighbour"),
        )
        .filter(F.col("n_users") >= min_common_users)
    )
    if only_for is None:
        items = items.withColumn("is_wanted", F.lit(True))
    else:
        requested_items = only_for.select(
            "item_id", F.lit(True).alias("is_wanted")
        ).distinct()
        items = items.join(requested_items, "item_id", "left").fillna(
            {"is_wanted": False}
        )
    relevant_items = items.filter(F.col("is_wanted") | F.col("is_neighbour"))
    indexed_items = add_row_numbers(
        relevant_items, [F.desc("is_neighbour"), "item_id"], "index"
    )
    return materialize(indexed_items.withColumn("index", F.col("index") - 1))


def _plan_tiles(
    items: DataFrame, tile_shape: tuple[int, int], cells_per_shard: int
) -> tuple[Tiling, int]:
    """Choose the fewest equal-width tiles and user shards that satisfy the size limits and still use every core."""
    n_items, n_neighbours, n_cells = items.agg(
        F.count("*"), F.count_if("is_neighbour"), total("n_users")
    ).first()
    max_height, max_width = tile_shape
    n_blocks = max(1, math.ceil(n_neighbours / max_width))
    width = max(1, math.ceil(n_neighbours / n_blocks))
    n_shards = n_cells // cells_per_shard + 1
    n_cores = items.sparkSession.sparkContext.defaultParallelism
    n_lanes = math.ceil(
        max(n_items / max_height, min(n_items + 1, n_cores / (n_blocks * n_shards)))
    )
    return Tiling(n_lanes, n_items // n_lanes + 1, n_blocks, width), n_shards


def _build_tiles(
    cells: DataFrame, items: DataFrame, tiling: Tiling, n_shards: int
) -> DataFrame:
    """Build one partition per shard and tile, holding the user-centred ratings of the tile's items and neighbours."""
    user_means = cells.groupBy("user_id").agg(
        (F.sum("total") / F.sum("n")).alias("mean"), F.count("*").alias("n_items")
    )
    centred_ratings = (
        attach(cells, items.drop("n_users"), "item_id")
        .repartition("user_id")
        .join(user_means.filter(F.col("n_items") > 1).hint("merge"), "user_id")
        .selectExpr(
            "user_id", "index", "is_wanted", "is_neighbour", "total / n - mean AS value"
        )
    )
    strips = centred_ratings.sortWithinPartitions("user_id").mapInArrow(
        lambda batches: build_strips(batches, tiling), STRIPS_SCHEMA
    )
    shard_id = F.pmod(F.xxhash64("first_user"), F.lit(n_shards))
    partition_id = (
        (shard_id * tiling.lanes + F.col("lane")) * tiling.blocks + F.col("block")
    ).cast("int")
    return strips.repartitionById(n_shards * tiling.lanes * tiling.blocks, partition_id)


def recommend_by_neighbours(
    new_ratings: DataFrame,
    neighbours: DataFrame,
    catalog: DataFrame,
    length: int = defaults.LIST_LENGTH,
) -> DataFrame:
    """Recommend unrated neighbours of each user's rated items, ranked by similarity-weighted average rating."""
    catalog_neighbours = attach(
        neighbours,
        catalog.select(F.col("item_id").alias("neighbour_id")),
        "neighbour_id",
        "left_semi",
    )
    neighbour_lists = catalog_neighbours.groupBy("item_id").agg(
        F.collect_list(F.struct("neighbour_id", "similarity")).alias("list")
    )
    user_ratings = new_ratings.groupBy(USER_ITEM_KEY).agg(
        F.avg("rating").alias("rating")
    )
    contributions = attach(
        user_ratings, materialize(neighbour_lists), "item_id"
    ).select("user_id", "rating", F.inline("list"))
    candidates = contributions.groupBy(
        "user_id", F.col("neighbour_id").alias("item_id")
    ).agg(
        (F.sum(F.col("rating") * F.col("similarity")) / F.sum("similarity")).alias(
            "prediction"
        ),
        F.count("*").alias("n_sources"),
    )
    order_by = [
        score_sort_key(F.col("prediction")).desc(),
        F.desc("n_sources"),
        "item_id",
    ]
    return get_top_n_per_group(
        candidates.join(user_ratings, USER_ITEM_KEY, "left_anti"),
        ["user_id"],
        order_by,
        length,
    )
