"""Jobs that fit, tune and test factor models by alternating least squares (ALS)."""

import logging
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.defaults import ITERATIONS, MODEL_SEED, RANK, RANKS, REGULARISATION
from reelrank.functions.dates import utc_year
from reelrank.functions.numbers import total
from reelrank.functions.splitting import TEST, TRAIN, VALIDATION, in_split
from reelrank.operators import backtesting, selection, training
from reelrank.operators.matrix import (
    USER_ITEM_KEY,
    split_cells,
    filter_timestamped,
    to_cells,
    training_cells,
    training_ratings,
    with_split,
)
from reelrank.operators.model import FactorModel, infer_vector_dimension
from reelrank.operators.parsing import parse_rating_lines
from reelrank.operators.rank_tests import evaluate_rankings
from reelrank.operators.signup import replay_signups
from reelrank.operators.training import AlsSettings
from reelrank.plans.inputs import (
    read_catalog,
    read_new_ratings,
    read_ratings,
    read_saved_model,
)
from reelrank.session import run_concurrently
from reelrank.sources.inputs import (
    create_dataframe,
    compute_input_digest,
    read_table,
    table_path,
)
from reelrank.sources.sizing import with_task_size_limit
from reelrank.sources.tables import VersionStore
from reelrank.sources.workspace import (
    materialize,
    materialize_large,
    resolve_output_folder,
    create_scratch_folder,
)
from reelrank.stores.models import ModelRegistry, save_model
from reelrank.stores.resumable import GridSearch, retrain

log = logging.getLogger(__name__)


@with_task_size_limit("ratings")
def als_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank: int = RANK,
    iterations: int = ITERATIONS,
    regularisation: float = REGULARISATION,
    seed: int = MODEL_SEED,
) -> DataFrame:
    """Fit user and item factors on the train split and save them with their hyperparameters.

    Returns one row per user and per item in the train split, distinguished by `side`.
    """
    train = training_ratings(read_ratings(spark, data_dir))
    model = training.fit_ratings(
        train, AlsSettings(rank, iterations, regularisation, seed)
    )
    model_store = VersionStore(
        resolve_output_folder(spark, output_dir, "als_fit") / "model"
    )
    return save_model(model.in_single_precision(), model_store.next()).vectors()


@with_task_size_limit("ratings")
def als_implicit_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank: int = RANK,
    confidence: float = 10.0,
) -> DataFrame:
    """Fit and save an implicit-feedback model that treats each rating as an interaction, regardless of its value.

    The target dot product is 1 for rated pairs, weighted by `confidence`, and 0 for all other pairs.
    """
    interactions = materialize_large(
        training.build_implicit_cells(read_ratings(spark, data_dir))
    )
    model = training.fit(interactions, AlsSettings(rank, confidence=confidence))
    model_store = VersionStore(
        resolve_output_folder(spark, output_dir, "als_implicit_fit") / "implicit_model"
    )
    return (
        save_model(model.in_single_precision(), model_store.next())
        .vectors()
        .withColumnRenamed("n_ratings", "n_seen")
    )


@with_task_size_limit("ratings")
def als_predict(spark: SparkSession, data_dir: str, rank: int = RANK) -> DataFrame:
    """Train a model and score each test row whose user and item were seen in training."""
    ratings = read_ratings(spark, data_dir)
    model, test_pairs = run_concurrently(
        spark,
        lambda: training.fit_ratings(training_ratings(ratings), AlsSettings(rank)),
        lambda: materialize_large(
            with_split(ratings).filter(in_split(TEST)).select(USER_ITEM_KEY)
        ),
    )
    return model.score(test_pairs)


@with_task_size_limit("ratings")
def als_rank_search(
    spark: SparkSession, data_dir: str, ranks: Sequence[int] = RANKS
) -> DataFrame:
    """Report each rank's validation RMSE on the stored ratings and flag the best rank."""
    return selection.build_rank_report(
        selection.select_best_rank(split_cells(read_ratings(spark, data_dir)), ranks)
    )


@with_task_size_limit("ratings")
def als_test_rmse(
    spark: SparkSession, data_dir: str, ranks: Sequence[int] = RANKS
) -> DataFrame:
    """Report the test RMSE on the stored ratings for the rank with the lowest validation RMSE."""
    cells = split_cells(read_ratings(spark, data_dir))
    model = selection.select_best_rank(cells, ranks).model
    return selection.compute_holdout_error(model, cells).select(
        F.lit(model.rank).alias("rank"), "*"
    )


@with_task_size_limit("rating_lines")
def select_and_test_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranks: Sequence[int] = RANKS,
) -> DataFrame:
    """Evaluate each rank on the raw rating lines, save the best model and report its test RMSE.

    Returns one row per rank; only the best by validation RMSE has a `test_rmse`. `baseline_rmse` covers every test
    row, while the model's errors cover only the rows it can score. Fails if no validation row can be scored.
    """
    parsed = parse_rating_lines(read_table(spark, data_dir, "rating_lines"))
    cells = split_cells(parsed.accepted(*USER_ITEM_KEY, "rating"))
    search_result = selection.select_best_rank(cells, ranks)
    model_store = VersionStore(
        resolve_output_folder(spark, output_dir, "select_and_test_model") / "model"
    )
    save_model(
        search_result.model,
        model_store.next(),
        {"trials": [trial._asdict() for trial in search_result.trials]},
    )
    return materialize(selection.model_report(search_result, cells))


@with_task_size_limit("ratings")
def als_retrain_rmse(
    spark: SparkSession, data_dir: str, ranks: Sequence[int] = RANKS
) -> DataFrame:
    """Compare test RMSE before and after retraining with sign-up ratings, to detect onboarding regressions."""
    cells = split_cells(read_ratings(spark, data_dir))
    base_model = selection.select_best_rank(cells, ranks).model
    retrained_model = selection.refit_with_new_ratings(
        base_model, cells, read_new_ratings(spark, data_dir)
    )

    def evaluate_model(stage: str, model: FactorModel) -> DataFrame:
        n_fitted = model.items.agg(total("n_ratings")).scalar()
        metadata_columns = (
            F.lit(stage).alias("stage"),
            F.lit(model.rank).alias("rank"),
            n_fitted.alias("n_fitted"),
        )
        return selection.compute_holdout_error(model, cells).select(
            *metadata_columns, "*"
        )

    return materialize(
        evaluate_model("before", base_model).union(
            evaluate_model("after", retrained_model)
        )
    )


@with_task_size_limit("ratings")
def als_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ranks: Sequence[int] = RANKS,
    regularisations: Sequence[float] = (0.03, 0.1, 0.3),
    trials_per_pass: int = 3,
) -> DataFrame:
    """Run a grid search over rank and regularisation, and flag the trial with the lowest validation RMSE.

    Rerunning with the same `output_dir`, even with a larger grid, runs only the missing trials.
    `stores.resumable.GridSearch(folder).winner()` loads the best model.
    """
    output = resolve_output_folder(spark, output_dir, "als_grid_search")
    output.claim(
        {"inputs": compute_input_digest(spark, table_path(data_dir, "ratings"))}
    )
    grid = [
        AlsSettings(rank, regularisation=reg_param)
        for rank in ranks
        for reg_param in regularisations
    ]
    search = GridSearch(output)
    search.run(read_ratings(spark, data_dir), grid, trials_per_pass)
    trials = search.trials()
    best_trial = selection.select_best_trial(trials)
    if best_trial:
        log.info(
            "the winning model is stored in %s", (trials[best_trial] / "model").path
        )
    schema = (
        "rank INT, regularisation DOUBLE, n_scored BIGINT, rmse DOUBLE, is_best BOOLEAN"
    )
    return create_dataframe(
        spark, [(*trial, trial == best_trial) for trial in trials], schema
    )


@with_task_size_limit("ratings")
def als_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5, rank: int = RANK
) -> DataFrame:
    """Run k-fold cross-validation and report the model and mean-baseline errors for each held-out fold.

    Both errors cover the same rows: those whose user and item occur in the other folds.
    """
    return backtesting.cross_validate(
        read_ratings(spark, data_dir), folds, AlsSettings(rank)
    )


@with_task_size_limit("ratings")
def als_time_backtest(
    spark: SparkSession, data_dir: str, rank: int = RANK
) -> DataFrame:
    """Backtest each year's ratings with a model trained only on earlier years, to avoid data leakage.

    Returns one row per UTC year except the first. The model and historical-mean baseline errors cover the same
    rows: those whose user and item occur in earlier years.
    """
    yearly_metrics = backtesting.backtest(
        filter_timestamped(read_ratings(spark, data_dir)),
        utc_year("rated_at"),
        AlsSettings(rank),
    )
    return yearly_metrics.withColumnRenamed("period", "year")


@with_task_size_limit("ratings")
def als_warm_start(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Retrain the saved model with a warm start from its item factors, and save the result.

    Rerunning with the same `output_dir` resumes from the last completed iteration.
    """
    item_factors = read_table(spark, data_dir, "item_factors")
    settings = AlsSettings(infer_vector_dimension(item_factors), iterations)
    output = resolve_output_folder(spark, output_dir, "als_warm_start")
    input_digest = compute_input_digest(
        spark, table_path(data_dir, "ratings"), table_path(data_dir, "item_factors")
    )
    output.claim({"inputs": input_digest, "settings": asdict(settings)})
    return retrain(
        to_cells(read_ratings(spark, data_dir)), item_factors, settings, output
    ).vectors()


@with_task_size_limit("ratings")
def als_early_stop(
    spark: SparkSession, data_dir: str, max_iterations: int = 20, min_gain: float = 0.02
) -> DataFrame:
    """Return the learning curve of a warm start on the train split, with early stopping.

    `objective` is the squared training error plus the regularisation penalty. Training stops once its
    relative improvement is at most `min_gain`.
    """
    item_factors = read_table(spark, data_dir, "item_factors")
    cells = split_cells(
        training.filter_known_items(read_ratings(spark, data_dir), item_factors)
    )
    return selection.trace_retraining(
        cells,
        item_factors,
        AlsSettings(infer_vector_dimension(item_factors), max_iterations),
        min_gain,
    )


@with_task_size_limit("ratings")
def als_ranking_test(
    spark: SparkSession, data_dir: str, iterations: int = ITERATIONS
) -> DataFrame:
    """Compare the model's ranking of held-out relevant items against mean-rating and popularity baselines.

    The model is warm-started on the train split. Each user's unseen items with more than 200 training ratings
    are ranked. An item is relevant if the user rated it at least 4 in the test split. `hit_rate` is the fraction of
    users with a relevant item in their top 20, `mrr` is the mean reciprocal rank of their first relevant item, and
    `mean_relative_position` is the mean percentile rank of relevant items, from near 0 (top) to 1 (bottom).
    """
    item_factors = read_table(spark, data_dir, "item_factors")
    ratings = training.filter_known_items(read_ratings(spark, data_dir), item_factors)
    train = training_cells(ratings)
    model = retrain(
        train,
        item_factors,
        AlsSettings(infer_vector_dimension(item_factors), iterations),
        create_scratch_folder(spark),
    )
    test = with_split(ratings).filter(in_split(TEST))
    return materialize(
        evaluate_rankings(model, train, test, read_catalog(spark, data_dir))
    )


def signup_backtest(
    spark: SparkSession, data_dir: str, n_given: Sequence[int] = (1, 2, 5, 10, 20)
) -> DataFrame:
    """Measure how many sign-up ratings are needed for personalised predictions to beat the mean baseline.

    Existing users are replayed as cold-start users, using their first rating of each item with a saved vector.
    """
    item_factors = read_table(spark, data_dir, "item_factors")
    return replay_signups(
        filter_timestamped(read_ratings(spark, data_dir)),
        item_factors,
        n_given,
        AlsSettings(infer_vector_dimension(item_factors)),
    )


@with_task_size_limit("ratings")
def promote_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, rank: int = RANK
) -> DataFrame:
    """Train a challenger model and promote it only if its validation error is lower than the champion's.

    `output_dir` is a `stores.models.ModelRegistry`. Until the first promotion, the saved model is the champion.
    """
    registry = ModelRegistry(resolve_output_folder(spark, output_dir, "promote_model"))
    champion = registry.in_service() or read_saved_model(spark, data_dir)
    cells = split_cells(read_ratings(spark, data_dir))
    challenger = training.fit(cells.filter(in_split(TRAIN)), AlsSettings(rank))
    validation = cells.filter(in_split(VALIDATION))
    comparison = materialize(
        selection.compare_on_shared_cells(champion, challenger, validation)
    )
    result = comparison.first()
    candidate = registry.add(challenger, result.asDict())
    if result.promoted:
        registry.put_in_service(candidate)
    return comparison
