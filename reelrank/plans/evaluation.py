"""Jobs that evaluate, rank and enrich predictions from external models."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.defaults import LIST_LENGTH
from reelrank.operators import evaluation, list_quality
from reelrank.operators.joins import attach
from reelrank.operators.statistics import item_stats, with_titles
from reelrank.plans.inputs import read_catalog, read_predictions, read_ratings
from reelrank.sources.inputs import read_table
from reelrank.sources.workspace import materialize

PREDICTION = ["model_name", "user_id", "item_id", "prediction"]


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join predictions to actual ratings and compute the squared error.

    A user-item pair with m predictions and n ratings produces m * n rows.
    """
    return evaluation.compute_squared_errors(
        read_predictions(spark, data_dir), read_ratings(spark, data_dir)
    )


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the root mean squared error of each model and flag the best one.

    The mean is over the joined rows from `prediction_errors`. A model with no matching ratings has a null RMSE.
    """
    raw_predictions = read_table(spark, data_dir, "predictions")
    return evaluation.rmse_by_model(
        read_predictions(spark, data_dir),
        read_ratings(spark, data_dir),
        raw_predictions,
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise on the ratings both scored, since skipping hard cases biases `rmse` downwards.

    Multiple predictions from one model for a user-item pair are averaged. `n_a_closer` and `n_b_closer`
    count the ratings on which each model has the smaller error.
    """
    return evaluation.compare_models(
        read_predictions(spark, data_dir), read_ratings(spark, data_dir)
    )


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each model's error by item popularity and user activity, bucketed by rating count.

    Items are `low` up to 200 ratings and `high` above 500; users are `low` up to 20 and `high` above 100.
    """
    return evaluation.error_by_support(
        read_predictions(spark, data_dir), read_ratings(spark, data_dir)
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure calibration by comparing predicted and actual ratings per model and prediction bin.

    `bin` is floor(2 * prediction), clamped to [0, 10]. In a well-calibrated model, `avg_rating` is
    close to `avg_prediction`.
    """
    return evaluation.calibration(
        read_predictions(spark, data_dir), read_ratings(spark, data_dir)
    )


def blend_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear blend of the models and return its weights and the test errors for comparison.

    The weights are fitted by ridge regression on the training ratings scored by every model.
    """
    return evaluation.blend(
        read_predictions(spark, data_dir), read_ratings(spark, data_dir)
    )


def top_k_predictions(
    spark: SparkSession, data_dir: str, length: int = LIST_LENGTH
) -> DataFrame:
    """Return the top `length` predictions per model and user, ranked by score."""
    return list_quality.top_predictions(read_predictions(spark, data_dir), length)


def ranking_metrics(
    spark: SparkSession, data_dir: str, length: int = LIST_LENGTH
) -> DataFrame:
    """Compute precision, recall and NDCG at k = `length` for each model.

    Models are evaluated on their top-k distinct items per user, and an item is relevant if rated 4 or higher.
    Metrics are averaged over users who have recommendations and at least one relevant item.
    """
    return list_quality.ranking_metrics(
        read_predictions(spark, data_dir), read_ratings(spark, data_dir), length
    )


def recommendation_coverage(
    spark: SparkSession, data_dir: str, length: int = LIST_LENGTH
) -> DataFrame:
    """Measure the catalog coverage and popularity bias of each model's recommendations.

    `avg_popularity` is the mean rating count of the recommended items. `gini` is 0 if all catalog items are
    recommended equally often and approaches 1 if a few items dominate.
    """
    stats = item_stats(read_ratings(spark, data_dir))
    catalog = read_catalog(spark, data_dir)
    return list_quality.catalog_coverage(
        read_predictions(spark, data_dir), stats, catalog, length
    )


def predictions_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich predictions with each item's rating count, dropping unrated items."""
    rating_counts = materialize(
        item_stats(read_ratings(spark, data_dir)).drop("avg_rating")
    )
    return attach(read_predictions(spark, data_dir), rating_counts, "item_id").select(
        *PREDICTION, "n_ratings"
    )


def predictions_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich predictions with each item's rating count and title, keeping only rated catalog items."""
    rating_counts = item_stats(read_ratings(spark, data_dir)).drop("avg_rating")
    item_lookup = materialize(with_titles(rating_counts, read_catalog(spark, data_dir)))
    return attach(read_predictions(spark, data_dir), item_lookup, "item_id").select(
        *PREDICTION, "n_ratings", "title"
    )
