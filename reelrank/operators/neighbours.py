"""Nearest-neighbour search over item and user vectors by cosine similarity."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank import defaults
from reelrank.functions.numbers import SCORE_DECIMALS
from reelrank.kernels.curves import (
    CURVE_POSITIONS_SCHEMA,
    compute_curve_positions,
    search_window,
)
from reelrank.kernels.top_scores import MATCHES, Search
from reelrank.operators.ranking import add_row_numbers, get_top_n_per_group
from reelrank.operators.vector_search import search_vectors, unit_vectors
from reelrank.session import get_shuffle_partitions


def similar_items(
    items: DataFrame,
    candidates: DataFrame,
    rank: int,
    length: int = defaults.LIST_LENGTH,
) -> DataFrame:
    """Return the top candidates by cosine similarity for each item with a non-zero vector, excluding the item itself."""
    self_pairs = candidates.select("item_id", "item_id")
    search = Search(rank, length, decimals=SCORE_DECIMALS)
    query_vectors = unit_vectors(items.select("item_id", "features"), rank)
    top_matches = search_vectors(
        query_vectors, unit_vectors(candidates, rank), self_pairs, search
    )
    return top_matches.toDF("item_id", "position", "similar_item_id", "similarity")


def similar_users(
    users: DataFrame,
    rank: int,
    length: int = 10,
    n_curves: int = 5,
    window_size: int = 500,
    seed: int = defaults.MODEL_SEED,
) -> DataFrame:
    """Return approximate nearest neighbours by cosine similarity for each user with a non-zero vector.

    Users are ordered along several space-filling curves, and each curve is split into equal windows of at
    least `window_size` users. A user is compared with its own window and the nearer half of each adjacent one.
    The cost per user is therefore independent of the user count, duplicate vectors just span more windows,
    and the result does not depend on session settings. More curves improve recall.
    """
    user_vectors = unit_vectors(
        users.select(F.col("user_id").alias("id"), "features"), rank
    )
    n_users = max(user_vectors.count(), 1)
    n_windows = max(n_users // max(window_size, length + 1), 1)
    curve_positions = user_vectors.mapInArrow(
        lambda batches: compute_curve_positions(batches, rank, n_curves, seed),
        CURVE_POSITIONS_SCHEMA,
    )
    ranked_positions = add_row_numbers(curve_positions, ["curve", "place", "id"])
    half_window_id = F.floor(
        (F.col("position") - 1) % n_users / n_users * (2 * n_windows)
    )
    window_id = F.floor(half_window_id / 2)
    members = ranked_positions.select(
        "*",
        F.posexplode(F.array(window_id, window_id + half_window_id % 2 * 2 - 1)).alias(
            "is_guest", "window"
        ),
    )
    members = members.filter(F.col("window").between(0, n_windows - 1)).drop(
        "place", "position"
    )

    def find_window_matches(table: pa.Table) -> pa.Table:
        return search_window(table, Search(rank, length))

    windows = members.repartition(
        get_shuffle_partitions(users.sparkSession), "curve", "window"
    ).groupBy("curve", "window")
    matches = windows.applyInArrow(find_window_matches, MATCHES)
    distinct_matches = matches.drop("position").repartition("owner_id").distinct()
    top_matches = get_top_n_per_group(
        distinct_matches, ["owner_id"], [F.desc("score"), "match_id"], length
    )
    return top_matches.toDF("user_id", "position", "similar_user_id", "similarity")
