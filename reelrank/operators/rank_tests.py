"""Ranking evaluation: the position of each user's held-out liked items among all their unseen items.

Positions are computed by counting higher-ranked items, which avoids materializing a user-item cross join.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank import defaults
from reelrank.functions.numbers import SCORE_DECIMALS, score_sort_key, total
from reelrank.kernels.top_scores import Search, count_ahead
from reelrank.operators.joins import attach
from reelrank.operators.matrix import USER_ITEM_KEY
from reelrank.operators.model import FactorModel
from reelrank.operators.ranking import add_row_numbers
from reelrank.operators.recommending import eligible_items
from reelrank.operators.statistics import compute_item_stats_from_cells
from reelrank.operators.vector_search import meet_targets
from reelrank.sources.inputs import create_dataframe
from reelrank.sources.workspace import materialize, materialize_large

BASELINE_SCORE_COLUMNS = {"mean": "avg_rating", "count": "n_ratings"}


def evaluate_rankings(
    model: FactorModel,
    train: DataFrame,
    test: DataFrame,
    catalog: DataFrame,
    top_n: int = defaults.LIST_LENGTH,
) -> DataFrame:
    """Return one row of ranking metrics per method: `model` score, `mean` rating and rating `count`.

    `train` holds the model's materialized training cells; `test` holds valid ratings for other user-item pairs.
    """
    stats = compute_item_stats_from_cells(train)
    candidates = materialize(
        eligible_items(model.items, stats, catalog).join(stats, "item_id")
    )
    candidate_ids = candidates.select("item_id")
    liked_pairs = materialize_large(
        test.filter(F.col("rating") >= defaults.MIN_LIKED_RATING)
        .select(USER_ITEM_KEY)
        .distinct()
    )
    liked = materialize_large(
        model.score(attach(liked_pairs, candidate_ids, "item_id", "left_semi"), "score")
    )
    seen = attach(train.select(USER_ITEM_KEY), candidate_ids, "item_id", "left_semi")
    model_positions = _personalised_ranks(liked, seen, model, candidates).withColumn(
        "method", F.lit("model")
    )
    positions = model_positions.unionByName(_baseline_ranks(liked, seen, candidates))
    user_metrics = positions.groupBy("method", "user_id").agg(
        F.count("*").alias("n_liked"),
        F.min("position").alias("best"),
        F.sum("position").alias("summed"),
    )
    n_unseen = candidates.count() - F.zeroifnull("count")
    metrics = (
        user_metrics.join(seen.groupBy("user_id").count(), "user_id", "left")
        .groupBy("method")
        .agg(
            F.count("*").alias("n_users"),
            total("n_liked").alias("n_liked"),
            F.avg((F.col("best") <= top_n).cast("int")).alias("hit_rate"),
            F.avg(1 / F.col("best")).alias("mrr"),
            (F.sum(F.col("summed") / n_unseen) / F.sum("n_liked")).alias(
                "mean_relative_position"
            ),
        )
    )
    methods = create_dataframe(
        train.sparkSession, zip(["model", *BASELINE_SCORE_COLUMNS]), "method STRING"
    )
    return methods.join(metrics, "method", "left").fillna({"n_users": 0, "n_liked": 0})


def _personalised_ranks(
    liked: DataFrame, seen: DataFrame, model: FactorModel, candidates: DataFrame
) -> DataFrame:
    queries = attach(liked, model.users, "user_id").select(
        *USER_ITEM_KEY, "score", "features"
    )
    counts, _ = meet_targets(
        queries.toDF("id", "own_id", "score", "features"),
        candidates.select("item_id", "features"),
        seen.select(USER_ITEM_KEY),
        model.rank,
        partial(count_ahead, search=Search(model.rank, 0, decimals=SCORE_DECIMALS)),
        "id BIGINT, own_id BIGINT, n_ahead BIGINT",
    )
    return (
        counts.toDF(*USER_ITEM_KEY, "n_ahead")
        .groupBy(USER_ITEM_KEY)
        .agg((F.sum("n_ahead") + 1).alias("position"))
    )


def _baseline_ranks(
    liked: DataFrame, seen: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each liked item's global rank per baseline, minus the number of higher-ranked items the user has seen.

    All baselines share a single shuffle by user.
    """
    ranks = candidates.select("item_id", *BASELINE_SCORE_COLUMNS.values())
    for method, score_col in BASELINE_SCORE_COLUMNS.items():
        ranks = add_row_numbers(
            ranks,
            [score_sort_key(F.col(score_col).cast("double")).desc(), "item_id"],
            method,
        )
    pairs = liked.select(*USER_ITEM_KEY, F.lit(False).alias("is_seen")).union(
        seen.select(*USER_ITEM_KEY, F.lit(True))
    )
    ranked = attach(
        pairs, materialize(ranks.select("item_id", *BASELINE_SCORE_COLUMNS)), "item_id"
    )
    for method in BASELINE_SCORE_COLUMNS:
        n_seen_ahead = F.count_if("is_seen").over(
            Window.partitionBy("user_id").orderBy(method)
        )
        ranked = ranked.withColumn(method, F.col(method) - n_seen_ahead)
    return ranked.filter(~F.col("is_seen")).unpivot(
        USER_ITEM_KEY, list(BASELINE_SCORE_COLUMNS), "method", "position"
    )
