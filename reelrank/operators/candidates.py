"""Candidate generation: the user-item pairs for a model to score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.joins import attach
from reelrank.session import get_shuffle_partitions
from reelrank.sources.workspace import materialize

ITEMS_PER_BLOCK = 2048


def candidate_pairs(
    users: DataFrame, catalog: DataFrame, seen: DataFrame | None = None
) -> DataFrame:
    """Return the cross join of distinct users and catalog items, excluding the pairs in `seen`.

    Item ids are hashed into blocks. Seen items are removed from each block before it is exploded,
    so the output, which is much larger than the inputs, is never shuffled.
    """
    n_blocks = catalog.count() // ITEMS_PER_BLOCK + 1
    block_id = F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)).alias("block")
    item_blocks = materialize(
        catalog.groupBy(block_id).agg(F.collect_set("item_id").alias("ids"))
    )
    all_block_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1)))
    user_blocks = users.select("user_id").distinct().withColumn("block", all_block_ids)
    user_blocks = user_blocks.repartition(
        get_shuffle_partitions(users.sparkSession), "user_id", "block"
    )
    item_ids = F.col("ids")
    if seen is not None:
        seen_in_catalog = attach(
            seen, catalog.select("item_id"), "item_id", "left_semi"
        )
        seen_sets = seen_in_catalog.groupBy("user_id", block_id).agg(
            F.collect_set("item_id").alias("seen")
        )
        user_blocks = user_blocks.join(seen_sets, ["user_id", "block"], "left")
        item_ids = F.coalesce(F.array_except(item_ids, "seen"), item_ids)
    return attach(user_blocks, item_blocks, "block").select(
        "user_id", F.explode(item_ids).alias("item_id")
    )
