"""Jobs that compute item and user similarity."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.defaults import LIST_LENGTH
from reelrank.operators import co_rating, neighbours
from reelrank.operators.model import infer_vector_dimension
from reelrank.operators.segments import segment_users
from reelrank.plans.inputs import (
    read_catalog,
    read_eligible_items,
    read_new_ratings,
    read_ratings,
)
from reelrank.sources.inputs import read_table
from reelrank.sources.sizing import with_task_size_limit
from reelrank.sources.tables import VersionStore
from reelrank.sources.workspace import materialize, resolve_output_folder


def similar_items(
    spark: SparkSession, data_dir: str, length: int = LIST_LENGTH
) -> DataFrame:
    """Return the most similar eligible items for each item that has a factor vector.

    `similarity` is the cosine similarity. Items with an all-zero vector are excluded.
    """
    item_factors = read_table(spark, data_dir, "item_factors")
    eligible_items = materialize(read_eligible_items(spark, data_dir))
    return neighbours.similar_items(
        item_factors, eligible_items, infer_vector_dimension(item_factors), length
    )


@with_task_size_limit("ratings")
def co_rated_neighbours(
    spark: SparkSession, data_dir: str, length: int = LIST_LENGTH
) -> DataFrame:
    """Find each item's nearest neighbours from co-ratings, without a trained model.

    A neighbour has more than 200 ratings and shares at least ten users (`n_common`) with the item.
    `similarity` is the adjusted cosine over those users (ratings centred on each user's mean) and must be positive.
    """
    return materialize(
        co_rating.co_rated_neighbours(read_ratings(spark, data_dir), length)
    )


@with_task_size_limit("ratings")
def recommend_by_item_neighbours(
    spark: SparkSession, data_dir: str, length: int = LIST_LENGTH
) -> DataFrame:
    """Recommend items to new users from the `co_rated_neighbours` of their rated items, without a trained model.

    `prediction` is the user's similarity-weighted mean rating of the `n_sources` items that have the
    recommended item as a neighbour.
    """
    new_ratings = read_new_ratings(spark, data_dir)
    item_neighbours = co_rating.co_rated_neighbours(
        read_ratings(spark, data_dir), only_for=new_ratings
    )
    return co_rating.recommend_by_neighbours(
        new_ratings, item_neighbours, read_catalog(spark, data_dir), length
    )


def approx_similar_users(
    spark: SparkSession, data_dir: str, length: int = 10
) -> DataFrame:
    """Find each known user's approximate nearest neighbours, at a cost linear in the number of users.

    `similarity` is the exact cosine similarity. About 90% of the results are true nearest neighbours.
    """
    user_factors = read_table(spark, data_dir, "user_factors")
    return neighbours.similar_users(
        user_factors, infer_vector_dimension(user_factors), length
    )


def taste_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_segments: int = 8,
) -> DataFrame:
    """Cluster known users by their factor vectors and save each cluster's size and centroid.

    Each segment is identified by its smallest user id. `distance` is the user's distance from the centroid.
    """
    user_factors = read_table(spark, data_dir, "user_factors")
    segmentation = segment_users(
        user_factors, infer_vector_dimension(user_factors), n_segments
    )
    VersionStore(
        resolve_output_folder(spark, output_dir, "taste_segments") / "segments"
    ).next().write_once(segmentation.segments)
    return segmentation.members
