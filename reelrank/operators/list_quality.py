"""Build top-N lists from supplied predictions and evaluate their quality. Inputs must contain only valid rows."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank import defaults
from reelrank.functions.numbers import total
from reelrank.operators.joins import attach, prefilter_by_keys
from reelrank.operators.matrix import USER_ITEM_KEY
from reelrank.operators.ranking import get_top_n_per_group

LIST_KEY = ["model_name", "user_id"]


def top_predictions(
    predictions: DataFrame, length: int = defaults.LIST_LENGTH
) -> DataFrame:
    """Return the top predictions per model and user. Items scored more than once are not deduplicated."""
    scores = predictions.select(*LIST_KEY, "item_id", "prediction")
    return get_top_n_per_group(
        scores, LIST_KEY, [F.desc("prediction"), "item_id"], length
    )


def _top_items(predictions: DataFrame, length: int) -> DataFrame:
    return top_predictions(
        predictions.groupBy(*LIST_KEY, "item_id").agg(
            F.max("prediction").alias("prediction")
        ),
        length,
    )


def ranking_metrics(
    predictions: DataFrame, ratings: DataFrame, length: int = defaults.LIST_LENGTH
) -> DataFrame:
    """Compute each model's mean precision, recall and NDCG over users with predictions and at least one liked item."""
    likes = prefilter_by_keys(ratings, predictions, "user_id").filter(
        F.col("rating") >= defaults.MIN_LIKED_RATING
    )
    likes = likes.select(USER_ITEM_KEY).distinct()
    user_metrics = (
        _top_items(predictions, length)
        .join(likes.withColumn("hit", F.lit(True)), USER_ITEM_KEY, "left")
        .groupBy(LIST_KEY)
        .agg(
            F.count("hit").alias("hits"),
            total(1 / F.log2(F.col("position") + 1), F.col("hit")).alias("gain"),
        )
        .join(likes.groupBy("user_id").agg(F.count("*").alias("n_liked")), "user_id")
    )
    ideal_dcg_by_length = F.lit(
        list(
            accumulate(1 / math.log2(position + 1) for position in range(1, length + 1))
        )
    )
    ideal_dcg = ideal_dcg_by_length[F.least("n_liked", F.lit(length)) - 1]
    return user_metrics.groupBy("model_name").agg(
        F.count("*").alias("n_users"),
        F.avg(F.col("hits") / length).alias(f"precision_at_{length}"),
        F.avg(F.col("hits") / F.col("n_liked")).alias(f"recall_at_{length}"),
        F.avg(F.col("gain") / ideal_dcg).alias(f"ndcg_at_{length}"),
    )


def catalog_coverage(
    predictions: DataFrame,
    stats: DataFrame,
    catalog: DataFrame,
    length: int = defaults.LIST_LENGTH,
) -> DataFrame:
    """Compute each model's catalog coverage, average item popularity and Gini coefficient of item exposure."""
    n_catalog = catalog.count()
    recommendations = _top_items(
        attach(predictions, catalog.select("item_id"), "item_id", "left_semi"), length
    )
    exposure = recommendations.groupBy("model_name", "item_id").agg(
        F.count("*").alias("shown"),
        F.count_if(F.col("position") == 1).alias("lists_led"),
    )
    # The Gini coefficient only requires ranking the few distinct exposure counts, not every item.
    exposure_histogram = (
        exposure.join(stats, "item_id", "left")
        .groupBy("model_name", "shown")
        .agg(
            F.count("*").alias("items"),
            F.sum("lists_led").alias("lists_led"),
            total("n_ratings").alias("ratings"),
        )
        .withColumn(
            "down_to",
            F.sum("items").over(
                Window.partitionBy("model_name").orderBy(F.desc("shown"))
            ),
        )
    )
    n_entries = F.col("items") * F.col("shown")
    mean_rank_weight = (n_catalog - 2 * F.col("down_to") + F.col("items")) / n_catalog
    return exposure_histogram.groupBy("model_name").agg(
        F.sum("lists_led").alias("n_users"),
        F.sum(n_entries).alias("n_entries"),
        F.sum("items").alias("n_items"),
        (F.sum("items") / n_catalog).alias("coverage"),
        (
            F.sum(F.col("shown").cast("double") * F.col("ratings")) / F.sum(n_entries)
        ).alias("avg_popularity"),
        (F.sum(mean_rank_weight * n_entries) / F.sum(n_entries)).alias("gini"),
    )
