"""Factor model selection and evaluation on held-out cells."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank import defaults
from reelrank.functions.numbers import root_mean_square, total
from reelrank.functions.splitting import TEST, TRAIN, VALIDATION, in_split
from reelrank.functions.vectors import dot
from reelrank.operators.alternation import UserPartitionCache
from reelrank.operators.baselines import mean_baseline
from reelrank.operators.matrix import squared_error, to_cells
from reelrank.operators.model import FactorModel
from reelrank.operators.training import (
    MAX_MODELS_PER_PASS,
    DEFAULT_ALS_SETTINGS,
    AlsSettings,
    Retraining,
    fit,
    fit_models,
)
from reelrank.sources.inputs import create_dataframe
from reelrank.sources.workspace import materialize


class Trial(NamedTuple):
    """Validation result for one set of hyperparameters; `rmse` is None if no row could be scored."""

    rank: int
    regularisation: float
    n_scored: int
    rmse: float | None


@dataclass(frozen=True)
class RankSelection:
    trials: list[Trial]
    model: FactorModel


def rmse_expr(prediction_col: str = "prediction") -> Column:
    """Return an aggregate expression for the RMSE of scored cells."""
    return root_mean_square(F.sum(squared_error(F.col(prediction_col))), F.sum("n"))


def compute_holdout_error(
    model: FactorModel, cells: DataFrame, split: str = TEST
) -> DataFrame:
    """Return a single row with `n_scored` and `rmse` for the ratings in `split` that the model can score."""
    return model.score(cells.filter(in_split(split))).agg(
        total("n").alias("n_scored"), rmse_expr().alias("rmse")
    )


def run_trials(
    cells: DataFrame,
    candidates: Sequence[AlsSettings],
    layout: UserPartitionCache | None = None,
) -> dict[Trial, FactorModel]:
    """Fit each candidate on the train split and evaluate it on the validation split, in as few passes as possible.

    Calls with the same `cells` can share the `layout` partition cache. User vectors are recomputed on every read.
    """
    trials = {}
    layout = layout or UserPartitionCache()
    for batch in batched(candidates, MAX_MODELS_PER_PASS):
        models = fit_models(cells, batch, in_split(TRAIN), in_split(VALIDATION), layout)
        metrics = models.errors().select("model", "n_scored", "rmse")
        errors = {index: error for index, *error in metrics.collect()}
        for index, config in enumerate(batch):
            trials[
                Trial(config.rank, config.regularisation, *errors.get(index, (0, None)))
            ] = models.model(index)
    return trials


def select_best_trial(trials: Iterable[Trial]) -> Trial | None:
    """Return the trial with the lowest RMSE, breaking ties by lower rank, then lower regularisation."""
    valid_trials = [
        trial
        for trial in trials
        if trial.rmse is not None and not math.isnan(trial.rmse)
    ]
    return min(
        valid_trials,
        key=lambda trial: (trial.rmse, trial.rank, trial.regularisation),
        default=None,
    )


def select_best_rank(
    cells: DataFrame,
    ranks: Sequence[int] = defaults.RANKS,
    settings: AlsSettings = DEFAULT_ALS_SETTINGS,
) -> RankSelection:
    """Fit one model per rank and select the one with the lowest validation RMSE. The test split is not used."""
    trials = run_trials(
        cells, [replace(settings, rank=rank) for rank in sorted(set(ranks))]
    )
    best = select_best_trial(trials)
    if best is None:
        raise ValueError(
            "no rank has a validation error: no validation rating's user and item occur in train"
        )
    return RankSelection(
        list(trials), replace(trials[best], users=materialize(trials[best].users))
    )


def build_rank_report(selection: RankSelection) -> DataFrame:
    rows = [
        (trial.rank, trial.rmse, trial.n_scored, trial.rank == selection.model.rank)
        for trial in selection.trials
    ]
    schema = (
        "rank INT, validation_rmse DOUBLE, n_validation_scored BIGINT, is_best BOOLEAN"
    )
    return create_dataframe(selection.model.users.sparkSession, rows, schema)


def model_report(selection: RankSelection, cells: DataFrame) -> DataFrame:
    """Report validation RMSE per rank, plus test RMSE for the best model and the training-mean baseline."""
    test_metrics = (
        compute_holdout_error(selection.model, cells).select(F.struct("*")).scalar()
    )
    baseline = mean_baseline(cells).select(F.struct("*")).scalar()
    return build_rank_report(selection).withColumns(
        {
            "test_rmse": F.when(F.col("is_best"), test_metrics["rmse"]),
            "n_test_scored": test_metrics["n_scored"],
            "train_mean": baseline["train_mean"],
            "baseline_rmse": baseline["rmse"],
        }
    )


def refit_with_new_ratings(
    model: FactorModel, cells: DataFrame, new_ratings: DataFrame
) -> FactorModel:
    """Retrain from scratch on the train split plus `new_ratings`, reusing the model's settings."""
    combined_cells = (
        cells.filter(in_split(TRAIN)).drop("split").unionByName(to_cells(new_ratings))
    )
    return fit(combined_cells, AlsSettings(**model.settings))


def compare_on_shared_cells(
    champion: FactorModel, challenger: FactorModel, cells: DataFrame
) -> DataFrame:
    """Return a single row with each model's RMSE on cells both can score, and whether to promote the challenger."""
    errors = challenger.score(champion.score(cells, "saved"), "new").agg(
        total("n").alias("n_compared"),
        rmse_expr("saved").alias("saved_rmse"),
        rmse_expr("new").alias("new_rmse"),
    )
    return errors.withColumn(
        "promoted", (F.col("new_rmse") < F.col("saved_rmse")).eqNullSafe(True)
    )


def trace_retraining(
    cells: DataFrame, items: DataFrame, settings: AlsSettings, tolerance: float
) -> DataFrame:
    """Retrain on the train split, stopping early once the objective's relative improvement is at most `tolerance`.

    Returns the objective, train RMSE and validation RMSE for each iteration, up to `settings.iterations`.
    Training metrics are derived from the items' normal equations, so only validation cells are scored.
    """
    train = cells.filter(in_split(TRAIN))
    n_train, sum_squares = train.agg(total("n"), total(squared_error(F.lit(0)))).first()
    penalty = total(
        settings.regularisation
        * F.col("n_ratings")
        * dot("features", "features", settings.rank)
    )
    retraining = Retraining(train, items, settings)
    history = []
    prev_objective = math.inf
    for iteration in range(1, settings.iterations + 1):
        model = retraining.iterate()
        model = replace(model, users=materialize(model.users))
        validation = compute_holdout_error(model, cells, VALIDATION).select("rmse")
        subqueries = (
            df.scalar()
            for df in (model.items.agg(penalty), model.users.agg(penalty), validation)
        )
        gains, item_penalty, user_penalty, validation_rmse = (
            retraining.item_gains().select("*", *subqueries).first()
        )
        # `sum_squares - gains` equals the sum of squared errors plus the item regularisation penalty.
        objective = sum_squares - gains + user_penalty
        train_rmse = (
            math.sqrt(max(sum_squares - gains - item_penalty, 0) / n_train)
            if n_train
            else None
        )
        history.append((iteration, objective, train_rmse, validation_rmse))
        if objective >= (1 - tolerance) * prev_objective:
            break
        prev_objective = objective
    schema = "round_no INT, objective DOUBLE, train_rmse DOUBLE, validation_rmse DOUBLE"
    return create_dataframe(cells.sparkSession, history, schema)
