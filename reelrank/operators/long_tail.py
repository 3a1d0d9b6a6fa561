"""Genre-based recommendations for long-tail items. Ratings must contain only valid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank import defaults
from reelrank.functions.fields import parse_genres
from reelrank.functions.numbers import SCORE_DECIMALS
from reelrank.kernels.top_scores import Search
from reelrank.operators.joins import attach
from reelrank.operators.matrix import USER_ITEM_KEY
from reelrank.operators.ranking import add_row_numbers
from reelrank.operators.statistics import item_stats, filter_by_min_support
from reelrank.operators.vector_search import search_vectors
from reelrank.sources.workspace import materialize

# Profile norms and cosine similarities below this are treated as zero.
EPSILON = 1e-9


def recommend_by_genre(
    ratings: DataFrame,
    catalog: DataFrame,
    max_ratings: int = defaults.RECOMMEND_MIN_RATINGS,
    length: int = defaults.LIST_LENGTH,
) -> DataFrame:
    """Recommend unseen items with at most `max_ratings` ratings, by cosine similarity to each user's genre profile.

    A profile is the per-genre sum of the user's rating deviations from the global mean.
    """
    stats = materialize(item_stats(ratings))
    global_mean = (
        stats.agg(
            F.sum(F.col("avg_rating") * F.col("n_ratings")) / F.sum("n_ratings")
        ).first()[0]
        or 0.0
    )
    exploded_genres = catalog.select(
        "item_id", F.explode(parse_genres(F.col("genres"))).alias("name")
    )
    genre_ids = materialize(
        add_row_numbers(exploded_genres.select("name").distinct(), ["name"], "genre")
    )
    item_genres = materialize(attach(exploded_genres, genre_ids, "name").drop("name"))
    n_genres = max(genre_ids.count(), 1)

    genre_deviations = attach(
        ratings.select(*USER_ITEM_KEY, (F.col("rating") - global_mean).alias("weight")),
        item_genres,
        "item_id",
    )
    profiles = genre_deviations.groupBy("user_id", "genre").agg(
        F.sum("weight").alias("weight")
    )
    long_tail_items = item_genres.join(
        filter_by_min_support(stats, max_ratings), "item_id", "left_anti"
    ).withColumn("weight", F.lit(1.0))
    vectors = _build_unit_vectors(profiles, "user_id", n_genres), _build_unit_vectors(
        long_tail_items, "item_id", n_genres
    )
    recommendations = search_vectors(
        *vectors,
        ratings.select(USER_ITEM_KEY),
        Search(n_genres, length, decimals=SCORE_DECIMALS)
    )
    return recommendations.toDF("user_id", "position", "item_id", "score").filter(
        F.col("score") >= EPSILON
    )


def _build_unit_vectors(weights: DataFrame, key: str, n_genres: int) -> DataFrame:
    """Build a unit vector per `key` from its (genre, weight) rows."""
    weight_maps = weights.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct("genre", "weight"))).alias(
            "weights"
        ),
        F.sqrt(F.sum(F.pow("weight", 2))).alias("length"),
    )
    genre_ids = F.sequence(F.lit(1).cast("long"), F.lit(n_genres))
    features = F.transform(
        genre_ids,
        lambda genre_id: F.zeroifnull(F.col("weights")[genre_id]) / F.col("length"),
    )
    return weight_maps.filter(F.col("length") >= EPSILON).select(
        key, features.alias("features")
    )
