"""Jobs that split the ratings and evaluate simple baselines on the holdout data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank import defaults
from reelrank.functions.splitting import SPLITS, TEST, VALIDATION, SplitRule
from reelrank.operators import audit, baselines, chart_lists, matrix
from reelrank.plans.inputs import read_catalog, read_ratings
from reelrank.sources.tables import VersionStore
from reelrank.sources.workspace import materialize, resolve_output_folder


def split_ratings(
    spark: SparkSession,
    data_dir: str,
    weights: tuple[int, int, int] = defaults.SPLIT_WEIGHTS,
    seed: int = defaults.SPLIT_SEED,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign each rating to train, validation or test by hashing its IDs, so experiments are reproducible.

    If `output_dir` is set, also write each split separately, plus the holdout pairs without their ratings.
    """
    labelled = matrix.with_split(
        read_ratings(spark, data_dir).drop("rated_at"), SplitRule(weights, seed)
    )
    if output_dir:
        with VersionStore(
            resolve_output_folder(spark, output_dir, "split_ratings") / "splits"
        ).next().staged() as staging:
            staging.write_parts(labelled, "split", SPLITS)
            validation, test = (
                (staging / name).read().withColumn("split", F.lit(name))
                for name in (VALIDATION, TEST)
            )
            (staging / "held_out_pairs").write_once(
                matrix.held_out_pairs(validation.union(test))
            )
    return labelled


def holdout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation and test rows without their ratings, for a model to score."""
    return matrix.held_out_pairs(split_ratings(spark, data_dir))


def global_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of all training ratings."""
    return baselines.training_mean(split_ratings(spark, data_dir))


def mean_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the training mean for every test row."""
    return baselines.predict_mean(split_ratings(spark, data_dir))


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of a baseline that always predicts the training mean.

    Every test row is scored, including cold-start rows that a factor model would drop.
    """
    return baselines.mean_baseline(
        materialize(matrix.summarise_ratings(split_ratings(spark, data_dir), "split"))
    )


def split_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the holdout ratings that cannot be scored because their user or item is not in the training set.

    A rating is scorable if both its user and item appear in training. If neither does, it counts as unknown for both.
    """
    return audit.cold_start_report(matrix.split_cells(read_ratings(spark, data_dir)))


def bias_baseline_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    iterations: int = 5,
    damping: float = 5.0,
) -> DataFrame:
    """Fit user and item biases as a stronger baseline than the mean, and return the errors per iteration.

    The prediction is the training mean plus both biases. Each bias is a mean residual shrunk towards 0,
    with `damping` as the pseudo-count.
    """
    model = baselines.fit_biases(
        matrix.split_cells(read_ratings(spark, data_dir)), iterations, damping
    )
    with VersionStore(
        resolve_output_folder(spark, output_dir, "bias_baseline_fit") / "offsets"
    ).next().staged() as staging:
        staging.write_tables({"items": model.item_offsets, "users": model.user_offsets})
        staging.write_json(
            "model.json",
            {"mean": model.mean, "iterations": iterations, "damping": damping},
        )
    return model.errors


def chart_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate of the chart as a baseline for personalised recommendations.

    Each user gets the top `k` (5, 10 and 20) items of the training set's chart, excluding those they rated in
    training. A hit is a recommended item that the user rated 4 or higher in the test set.
    """
    return chart_lists.chart_hit_rate(
        read_ratings(spark, data_dir), read_catalog(spark, data_dir)
    )
