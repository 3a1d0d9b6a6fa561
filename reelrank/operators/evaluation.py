"""Evaluate supplied predictions against actual ratings. Both inputs must contain only valid rows.

A user-item pair with m predictions and n ratings produces m * n matches. Only `compute_squared_errors`
outputs these rows; everywhere else, both sides are pre-aggregated per pair to avoid join fan-out.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.numbers import root_mean_square, deterministic_sum, total
from reelrank.functions.splitting import TEST, TRAIN, in_split
from reelrank.operators.joins import FactTable, attach, prefilter_by_keys
from reelrank.operators.matrix import USER_ITEM_KEY, squared_error, to_cells, with_split
from reelrank.operators.partial_sums import gram_matrix
from reelrank.sources.inputs import create_dataframe
from reelrank.sources.workspace import materialize, materialize_large

# Inclusive upper bounds on the rating count for the "low" and "middle" bands.
ITEM_BANDS = (200, 500)
USER_BANDS = (20, 100)

# Absolute errors that differ by no more than this are a tie.
TIE_TOLERANCE = 1e-9


def compute_squared_errors(predictions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join predictions to ratings on user and item, and return the squared error of each match.

    Skewed keys are handled by salting in the ratings, and by adaptive query execution in the predictions.
    """
    matches = attach(
        prefilter_by_keys(
            ratings.select(*USER_ITEM_KEY, "rating"), predictions, "user_id"
        ),
        predictions,
        USER_ITEM_KEY,
    )
    error = F.pow(F.col("rating") - F.col("prediction"), 2)
    return matches.select(
        "model_name",
        *USER_ITEM_KEY,
        "prediction",
        "rating",
        error.alias("squared_error"),
    )


def _aggregate_predictions(predictions: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return the count (`m`), mean (`score`) and variance of the predictions per model and user-item pair."""
    value, count = F.col("prediction"), F.count("*")
    all_equal = F.min(value) == F.max(value)
    mean = deterministic_sum(value) / count
    return predictions.groupBy("model_name", *USER_ITEM_KEY, *extra_keys).agg(
        count.alias("m"),
        F.when(all_equal, F.min(value)).otherwise(mean).alias("score"),
        F.when(all_equal, 0)
        .otherwise(F.abs(deterministic_sum(value * value) / count - mean * mean))
        .alias("variance"),
    )


def _aggregate_matches(
    predictions: DataFrame, ratings: DataFrame, **extra_keys: Column
) -> DataFrame:
    scores = _aggregate_predictions(
        predictions, *(column.alias(name) for name, column in extra_keys.items())
    )
    cells = to_cells(prefilter_by_keys(ratings, predictions, "user_id"))
    n_matches = F.col("m") * F.col("n")
    squared_errors = F.col("m") * squared_error(F.col("score")) + n_matches * F.col(
        "variance"
    )
    return (
        scores.join(cells, USER_ITEM_KEY)
        .groupBy("model_name", *extra_keys)
        .agg(
            F.sum(n_matches).alias("n_scored"),
            (F.sum(n_matches * F.col("score")) / F.sum(n_matches)).alias(
                "avg_prediction"
            ),
            (F.sum(F.col("m") * F.col("total")) / F.sum(n_matches)).alias("avg_rating"),
            root_mean_square(deterministic_sum(squared_errors), F.sum(n_matches)).alias(
                "rmse"
            ),
        )
    )


def rmse_by_model(
    predictions: DataFrame, ratings: DataFrame, models: DataFrame
) -> DataFrame:
    """Compute the RMSE of each distinct `model_name` in `models` and flag the best, breaking ties by name."""
    metrics = _aggregate_matches(predictions, ratings).select(
        "model_name", "rmse", "n_scored"
    )
    model_names = models.select("model_name").distinct()
    errors = materialize(
        model_names.join(metrics, "model_name", "left").fillna({"n_scored": 0})
    )
    ranked = errors.filter(F.col("rmse").isNotNull()).orderBy("rmse", "model_name")
    return errors.withColumn(
        "is_best",
        F.col("model_name").eqNullSafe(ranked.select("model_name").limit(1).scalar()),
    )


def calibration(predictions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compare predicted and actual ratings per model and half-star prediction bin. The outer bins are open-ended."""
    half_stars = F.least(F.greatest(F.col("prediction") * 2, F.lit(0.0)), F.lit(10.0))
    return _aggregate_matches(predictions, ratings, bin=half_stars.cast("int"))


def _rating_counts(ratings: DataFrame) -> DataFrame:
    return materialize_large(
        ratings.groupBy(*USER_ITEM_KEY, "rating").agg(F.count("*").alias("n"))
    )


def _with_band(
    df: DataFrame, ratings: DataFrame, side: str, thresholds: tuple[int, int]
) -> DataFrame:
    key, band_col, (low_max, middle_max) = f"{side}_id", f"{side}_band", thresholds
    counts_above_low = ratings.groupBy(key).count().filter(F.col("count") > low_max)
    bands = counts_above_low.select(
        key,
        F.when(F.col("count") > middle_max, "high").otherwise("middle").alias(band_col),
    )
    return attach(df, materialize(bands), key, "left").fillna({band_col: "low"})


def error_by_support(predictions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each model's RMSE and MAE, grouped by item and user rating-count bands."""
    user_ratings = prefilter_by_keys(ratings, predictions, "user_id")
    prediction_counts = predictions.groupBy(
        "model_name", *USER_ITEM_KEY, "prediction"
    ).agg(F.count("*").alias("m"))
    matches = materialize(
        FactTable(_rating_counts(user_ratings), USER_ITEM_KEY).join_salted(
            prediction_counts
        )
    )
    banded_matches = _with_band(
        _with_band(matches, user_ratings, "user", USER_BANDS),
        ratings,
        "item",
        ITEM_BANDS,
    )
    n_matches = F.col("m") * F.col("n")
    error = F.abs(F.col("rating") - F.col("prediction"))
    return banded_matches.groupBy("model_name", "item_band", "user_band").agg(
        F.sum(n_matches).alias("n_scored"),
        root_mean_square(F.sum(n_matches * error * error), F.sum(n_matches)).alias(
            "rmse"
        ),
        (F.sum(n_matches * error) / F.sum(n_matches)).alias("mae"),
    )


def _collect_scores_per_pair(predictions: DataFrame) -> DataFrame:
    """Collect each user-item pair's scores into an array with one entry per model, sorted by model name."""
    sorted_scores = F.sort_array(F.collect_list(F.struct("model_name", "score")))
    return (
        _aggregate_predictions(predictions)
        .groupBy(USER_ITEM_KEY)
        .agg(sorted_scores.alias("scores"))
    )


def compare_models(predictions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compare each pair of models on the ratings that both have scored.

    A rating's pairwise comparisons are generated and aggregated within one task, so they are never shuffled.
    """
    rating_counts = FactTable(
        _rating_counts(prefilter_by_keys(ratings, predictions, "user_id")),
        USER_ITEM_KEY,
    )
    scored_ratings = rating_counts.join_salted(_collect_scores_per_pair(predictions))
    exploded_scores = scored_ratings.select(
        "n", "rating", "scores", F.posexplode("scores").alias("index", "a")
    )
    remaining_scores = F.slice("scores", F.col("index") + 2, F.size("scores"))
    model_pairs = exploded_scores.select(
        "n", "rating", "a", F.explode(remaining_scores).alias("b")
    )
    error_a, error_b = (
        F.abs(F.col("rating") - F.col(f"{side}.score")) for side in "ab"
    )
    return model_pairs.groupBy(
        F.col("a.model_name").alias("model_a"), F.col("b.model_name").alias("model_b")
    ).agg(
        F.sum("n").alias("n_shared"),
        root_mean_square(F.sum(F.col("n") * error_a * error_a), F.sum("n")).alias(
            "rmse_a"
        ),
        root_mean_square(F.sum(F.col("n") * error_b * error_b), F.sum("n")).alias(
            "rmse_b"
        ),
        total("n", error_b - error_a > TIE_TOLERANCE).alias("n_a_closer"),
        total("n", error_a - error_b > TIE_TOLERANCE).alias("n_b_closer"),
    )


def blend(
    predictions: DataFrame, ratings: DataFrame, penalty: float = 0.1
) -> DataFrame:
    """Fit a ridge regression of ratings on the models' scores and compare the blend with each model.

    Only ratings scored by every model are used: the train split for fitting, the test split for evaluation.
    """
    model_names = sorted(
        name for (name,) in predictions.select("model_name").distinct().collect()
    )
    fully_scored_pairs = _collect_scores_per_pair(predictions).filter(
        F.size("scores") == len(model_names)
    )
    scores = fully_scored_pairs.select(
        *USER_ITEM_KEY, F.col("scores.score").alias("scores")
    )
    cells = materialize(
        with_split(
            scores.join(
                to_cells(prefilter_by_keys(ratings, predictions, "user_id")),
                USER_ITEM_KEY,
            )
        )
    )

    intercept, *weights = _fit_ridge(
        cells.filter(in_split(TRAIN)), len(model_names), penalty
    )
    intercept_col = F.lit(intercept).cast("double")
    weights_col = F.lit(weights).cast("array<double>")
    blended_score = F.aggregate(
        F.zip_with("scores", weights_col, lambda x, w: x * w),
        intercept_col,
        lambda acc, x: acc + x,
    )
    test_metrics = (
        cells.filter(in_split(TEST))
        .withColumn("blend_error", squared_error(blended_score))
        .select("*", F.posexplode("scores").alias("index", "score"))
        .groupBy("index")
        .agg(
            root_mean_square(F.sum(squared_error(F.col("score"))), F.sum("n")).alias(
                "model_rmse"
            ),
            root_mean_square(F.sum("blend_error"), F.sum("n")).alias("blend_rmse"),
            F.sum("n").alias("n_test"),
        )
    )
    models = create_dataframe(
        cells.sparkSession,
        zip(range(len(model_names)), model_names, weights),
        "index INT, model_name STRING, weight DOUBLE",
    )
    report = models.join(test_metrics, "index", "left").fillna({"n_test": 0})
    return report.select(
        "model_name",
        "weight",
        "model_rmse",
        intercept_col.alias("intercept"),
        "blend_rmse",
        "n_test",
    )


def _fit_ridge(train: DataFrame, n_models: int, penalty: float) -> list[float | None]:
    """Return the unpenalised intercept followed by the weights, or all None if there are no training rows."""
    augmented_row = F.concat(
        F.array(F.lit(1.0)), F.col("scores"), F.array(F.col("total") / F.col("n"))
    )
    gram = gram_matrix(train, augmented_row, F.col("n"), n_models + 2)
    if not gram[0, 0]:
        return [None] * (n_models + 1)
    return np.linalg.solve(
        gram[:-1, :-1] + np.diag([0.0] + [penalty] * n_models), gram[:-1, -1]
    ).tolist()
