"""Jobs that serve recommendations from the saved model, with the chart as a fallback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.defaults import LIST_LENGTH
from reelrank.operators import candidates, fold_in, recommending
from reelrank.operators.chart_lists import lists_from_chart
from reelrank.operators.charts import whole_chart
from reelrank.operators.joins import attach
from reelrank.operators.long_tail import recommend_by_genre
from reelrank.operators.matrix import USER_ITEM_KEY, to_cells
from reelrank.operators.model import infer_vector_dimension
from reelrank.operators.parsing import parse_rating_lines
from reelrank.operators.sketches import estimate_error_quantiles
from reelrank.operators.statistics import item_stats
from reelrank.operators.training import AlsSettings, filter_known_items
from reelrank.plans.inputs import (
    read_catalog,
    read_eligible_items,
    read_new_ratings,
    read_ratings,
    read_saved_model,
)
from reelrank.sources.folders import Folder
from reelrank.sources.inputs import compute_fingerprint, read_table
from reelrank.sources.schemas import TIMESTAMPED_RATINGS_SCHEMA
from reelrank.sources.sizing import with_task_size_limit
from reelrank.sources.tables import AppendTable, VersionedTable
from reelrank.sources.workspace import (
    materialize,
    materialize_large,
    resolve_output_folder,
)

PUBLISHED = "user_id BIGINT, position BIGINT, item_id BIGINT, title STRING, prediction DOUBLE, refreshed BOOLEAN"


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct user-item pair in the ratings whose user and item are known to the saved model."""
    return read_saved_model(spark, data_dir).score(
        read_table(spark, data_dir, "ratings").select(USER_ITEM_KEY).distinct(),
        distinct=True,
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the saved model's absolute prediction error."""
    return estimate_error_quantiles(
        read_saved_model(spark, data_dir).score(
            read_ratings(spark, data_dir).drop("rated_at")
        )
    )


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join new users with catalog items to generate candidates for an external model to score."""
    return candidates.candidate_pairs(
        read_new_ratings(spark, data_dir), read_catalog(spark, data_dir)
    )


def unseen_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `candidate_pairs`, excluding the items each user rated at sign-up."""
    new_ratings = read_new_ratings(spark, data_dir)
    return candidates.candidate_pairs(
        new_ratings, read_catalog(spark, data_dir), seen=new_ratings
    )


def get_recommendations_table(folder: Folder) -> VersionedTable:
    """Return the table that `recommend_all_users` overwrites and `refresh_recommendations` updates incrementally."""
    return VersionedTable(folder / "recommendations", PUBLISHED, ["user_id"])


@with_task_size_limit("ratings", "user_factors")
def recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Run a full refresh, overwriting all recommendations with each known user's top unseen items.

    An item is eligible if it is in the catalog, has a factor vector and has more than 200 ratings. Ties are
    broken by lowest item ID.
    """
    table = get_recommendations_table(
        resolve_output_folder(spark, output_dir, "recommendations")
    )
    recs = _recommend_from_saved_model(
        spark, data_dir, read_eligible_items(spark, data_dir), length
    )
    table.replace(
        _prepare_for_publishing(recs, read_catalog(spark, data_dir), refreshed=False)
    )
    return table.read().drop("refreshed")


@with_task_size_limit("ratings", "rating_lines", "user_factors")
def refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    length: int = LIST_LENGTH,
) -> DataFrame:
    """Run an incremental refresh, recomputing recommendations only for users with new ratings.

    Their factors are refitted on their stored and incoming ratings. Batches are retained in `output_dir`, and
    ratings from earlier batches are included until they appear in the stored ratings. If `output_dir` has no
    recommendations yet, the table is first initialised as in `recommend_all_users`.
    """
    output_folder = resolve_output_folder(spark, output_dir, "recommendations")
    table = get_recommendations_table(output_folder)
    batches = AppendTable(output_folder / "deliveries", TIMESTAMPED_RATINGS_SCHEMA)
    catalog = read_catalog(spark, data_dir)
    item_factors = read_table(spark, data_dir, "item_factors")
    eligible = materialize(read_eligible_items(spark, data_dir))
    if not table.count():
        table.replace(
            _prepare_for_publishing(
                _recommend_from_saved_model(spark, data_dir, eligible, length),
                catalog,
                refreshed=False,
            )
        )
    lines = read_table(spark, data_dir, "rating_lines")
    batch_id = compute_fingerprint(lines)
    batch_ratings = batches.append(
        parse_rating_lines(lines).accepted(*USER_ITEM_KEY, "rating", "rated_at"),
        batch_id,
    )
    affected_users = materialize(
        filter_known_items(batch_ratings, item_factors).select("user_id").distinct()
    )
    prior_ratings = _get_rating_history(
        affected_users, read_ratings(spark, data_dir), batches.read(without=batch_id)
    )
    history = prior_ratings.unionByName(batch_ratings.drop("rated_at"))
    recs = recommending.lists_from_history(
        history, item_factors, eligible, infer_vector_dimension(item_factors), length
    )
    table.revise(
        _prepare_for_publishing(recs, catalog, refreshed=True),
        affected_users,
        only_touched=True,
    )
    return table.read().drop("title")


def approx_recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    length: int = LIST_LENGTH,
    max_cosine: float = 0.98,
) -> DataFrame:
    """Approximate `recommend_all_users` for large catalogs by pruning items with small vector norms.

    Predictions are exact and pruning does not shorten the lists. An item can be missed only if its cosine
    similarity to the user's vector exceeds `max_cosine`; lower values prune more.
    """
    model = read_saved_model(spark, data_dir)
    eligible = read_eligible_items(spark, data_dir)
    seen = read_ratings(spark, data_dir)
    return recommending.best_unseen(
        model.users, eligible, seen, model.rank, length, max_cosine=max_cosine
    )


@with_task_size_limit("ratings", "user_factors")
def explain_recommendations(
    spark: SparkSession, data_dir: str, length: int = LIST_LENGTH
) -> DataFrame:
    """Add a "because you liked" explanation to each personalised recommendation.

    The explanation is the item, among those the user rated 4 or higher, with the highest cosine
    `similarity` to the recommended item. It is null if there is no such item.
    """
    recs = _recommend_from_saved_model(
        spark, data_dir, read_eligible_items(spark, data_dir), length
    )
    item_factors = read_table(spark, data_dir, "item_factors")
    catalog = read_catalog(spark, data_dir)
    explained = recommending.explain(
        recs,
        read_ratings(spark, data_dir),
        item_factors,
        catalog,
        infer_vector_dimension(item_factors),
    )
    return materialize_large(explained)


def item_audiences(
    spark: SparkSession, data_dir: str, length: int = LIST_LENGTH
) -> DataFrame:
    """Return the top-scoring users for each eligible item, excluding users who have already rated it."""
    model = read_saved_model(spark, data_dir)
    eligible = read_eligible_items(spark, data_dir)
    return recommending.best_audiences(
        model.users, eligible, read_ratings(spark, data_dir), model.rank, length
    )


def recommend_from_chart(
    spark: SparkSession, data_dir: str, length: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the top unseen chart items as a cold-start fallback for users without a factor vector."""
    ratings = read_ratings(spark, data_dir)
    known_users = read_table(spark, data_dir, "user_factors").select("user_id")
    chart = whole_chart(item_stats(ratings), read_catalog(spark, data_dir))
    return lists_from_chart(
        attach(ratings.select(USER_ITEM_KEY), known_users, "user_id", "left_anti"),
        chart,
        length,
    )


def recommend_long_tail(
    spark: SparkSession, data_dir: str, length: int = LIST_LENGTH
) -> DataFrame:
    """Use genre preferences to recommend long-tail items, which have too few ratings for the model to recommend.

    Items with at most 200 ratings, including unrated ones, are recommended to users who rate their genres above the
    global mean. `score` is the cosine similarity of the item's genres and the user's profile, and is always positive.
    """
    return recommend_by_genre(
        read_ratings(spark, data_dir), read_catalog(spark, data_dir), length=length
    )


def fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factors for new users from the saved item factors, so they can be served without retraining.

    Each vector is the regularised least-squares fit to the user's ratings of items that have factors.
    """
    item_factors = read_table(spark, data_dir, "item_factors")
    return fold_in.fold_in_users(
        to_cells(read_new_ratings(spark, data_dir)),
        item_factors,
        AlsSettings(infer_vector_dimension(item_factors)),
    )


def fold_in_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute factors for items missing from the model, using the saved user factors and those users' ratings."""
    model = read_saved_model(spark, data_dir)
    ratings = read_ratings(spark, data_dir).drop("rated_at")
    unknown_item_ratings = attach(
        ratings, model.items.select("item_id"), "item_id", "left_anti"
    )
    return fold_in.fold_in_items(
        unknown_item_ratings, model.users, AlsSettings(model.rank)
    )


def _get_rating_history(
    users: DataFrame, ratings: DataFrame, prior_batches: DataFrame
) -> DataFrame:
    """Return the users' stored ratings plus their ratings from `prior_batches` that are not yet stored.

    Timestamps are only needed to deduplicate across the two sources.
    """
    if prior_batches.isEmpty():
        return attach(ratings.drop("rated_at"), users, "user_id", "left_semi")
    ratings = materialize_large(attach(ratings, users, "user_id", "left_semi"))
    return ratings.unionByName(
        attach(prior_batches, users, "user_id", "left_semi").exceptAll(ratings)
    ).drop("rated_at")


def _recommend_from_saved_model(
    spark: SparkSession, data_dir: str, eligible: DataFrame, length: int
) -> DataFrame:
    model = read_saved_model(spark, data_dir)
    return recommending.best_unseen(
        model.users, eligible, read_ratings(spark, data_dir), model.rank, length
    )


def _prepare_for_publishing(
    recs: DataFrame, catalog: DataFrame, refreshed: bool
) -> DataFrame:
    return attach(recs, catalog.select("item_id", "title"), "item_id").withColumn(
        "refreshed", F.lit(refreshed)
    )
