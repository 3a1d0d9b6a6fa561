"""Connected components of the bipartite user-item graph, where each rating is an edge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.joins import attach
from reelrank.operators.matrix import USER_ITEM_KEY
from reelrank.sources.workspace import materialize, materialize_large


def rating_components(ratings: DataFrame) -> DataFrame:
    """Return the component id (its smallest item id) and component size for each user and item.

    Each user is first contracted into the smallest item id they rated, so the iterative step
    runs on an item-only graph.
    """
    min_item_per_user = materialize(
        ratings.groupBy("user_id").agg(F.min("item_id").alias("low"))
    )
    pairs_with_min_item = attach(
        ratings.select(USER_ITEM_KEY), min_item_per_user, "user_id"
    )
    edges = materialize(
        pairs_with_min_item.select(F.col("item_id").alias("high"), "low").distinct()
    )
    roots = component_roots(edges.filter(F.col("high") != F.col("low")))
    item_components = materialize(
        edges.select(F.col("high").alias("node"))
        .distinct()
        .join(roots, "node", "left")
        .select("node", F.coalesce("lowest", "node").alias("component_id"))
    )
    users_per_item = min_item_per_user.groupBy(F.col("low").alias("node")).count()
    component_sizes = (
        item_components.join(users_per_item, "node", "left")
        .groupBy("component_id")
        .agg(F.sum("count").alias("n_users"), F.count("*").alias("n_items"))
    )
    component_lookup = materialize(
        attach(item_components, materialize(component_sizes), "component_id")
    )
    members = min_item_per_user.select(
        F.lit("user").alias("side"),
        F.col("user_id").alias("id"),
        F.col("low").alias("node"),
    )
    members = members.union(item_components.select(F.lit("item"), "node", "node"))
    return attach(members, component_lookup, "node").select(
        "side", "id", "component_id", "n_users", "n_items"
    )


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its component (`lowest`). Edges must satisfy `high` > `low`.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which shorten even the longest
    path by a constant factor each round, until every component is a star centred on its smallest node.
    """
    is_large_star = True
    while True:
        nodes = materialize(_build_neighbourhoods(edges))
        min_neighbours = nodes.select("node", "lowest")
        if nodes.filter(~F.col("settled")).isEmpty():
            return min_neighbours
        if is_large_star:
            new_edges = attach(
                edges.withColumnRenamed("low", "node"), min_neighbours, "node"
            ).select("high", "lowest")
        else:
            source_node = F.when(
                F.col("low") == F.col("lowest"), F.col("node")
            ).otherwise(F.col("low"))
            new_edges = attach(
                edges.withColumnRenamed("high", "node"), min_neighbours, "node"
            ).select(source_node, "lowest")
        edges = materialize_large(new_edges.toDF("high", "low").distinct())
        is_large_star = not is_large_star


def _build_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node's neighbourhood minimum, marking star centres and single-edge leaves as `settled`."""
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
    min_node = F.least("node", F.min("neighbour"))
    is_converged = (min_node == F.col("node")) | (F.count("*") == 1)
    return adjacency.groupBy("node").agg(
        min_node.alias("lowest"), is_converged.alias("settled")
    )
